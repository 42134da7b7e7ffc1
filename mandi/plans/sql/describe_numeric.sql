SELECT 'original_price_inr' AS column_name, count(original_price_inr) AS count, sum(original_price_inr)::DOUBLE / count(original_price_inr) AS mean,
       stddev_samp(original_price_inr::DOUBLE) AS std, min(original_price_inr)::DOUBLE AS min, quantile_cont(original_price_inr::DOUBLE, 0.25) AS p25,
       quantile_cont(original_price_inr::DOUBLE, 0.5) AS p50, quantile_cont(original_price_inr::DOUBLE, 0.75) AS p75, max(original_price_inr)::DOUBLE AS max
FROM txn_fact
UNION ALL SELECT 'discount_percent' AS column_name, count(discount_percent) AS count, sum(discount_percent)::DOUBLE / count(discount_percent) AS mean,
       stddev_samp(discount_percent::DOUBLE) AS std, min(discount_percent)::DOUBLE AS min, quantile_cont(discount_percent::DOUBLE, 0.25) AS p25,
       quantile_cont(discount_percent::DOUBLE, 0.5) AS p50, quantile_cont(discount_percent::DOUBLE, 0.75) AS p75, max(discount_percent)::DOUBLE AS max
FROM txn_fact
UNION ALL SELECT 'delivery_days' AS column_name, count(delivery_days) AS count, sum(delivery_days)::DOUBLE / count(delivery_days) AS mean,
       stddev_samp(delivery_days::DOUBLE) AS std, min(delivery_days)::DOUBLE AS min, quantile_cont(delivery_days::DOUBLE, 0.25) AS p25,
       quantile_cont(delivery_days::DOUBLE, 0.5) AS p50, quantile_cont(delivery_days::DOUBLE, 0.75) AS p75, max(delivery_days)::DOUBLE AS max
FROM txn_fact
UNION ALL SELECT 'corrected_price' AS column_name, count(corrected_price) AS count, sum(corrected_price)::DOUBLE / count(corrected_price) AS mean,
       stddev_samp(corrected_price::DOUBLE) AS std, min(corrected_price)::DOUBLE AS min, quantile_cont(corrected_price::DOUBLE, 0.25) AS p25,
       quantile_cont(corrected_price::DOUBLE, 0.5) AS p50, quantile_cont(corrected_price::DOUBLE, 0.75) AS p75, max(corrected_price)::DOUBLE AS max
FROM txn_fact
UNION ALL SELECT 'customer_rating' AS column_name, count(customer_rating) AS count, sum(customer_rating)::DOUBLE / count(customer_rating) AS mean,
       stddev_samp(customer_rating::DOUBLE) AS std, min(customer_rating)::DOUBLE AS min, quantile_cont(customer_rating::DOUBLE, 0.25) AS p25,
       quantile_cont(customer_rating::DOUBLE, 0.5) AS p50, quantile_cont(customer_rating::DOUBLE, 0.75) AS p75, max(customer_rating)::DOUBLE AS max
FROM txn_fact
