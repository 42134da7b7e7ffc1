WITH acc AS (
  SELECT * FROM catalog_feed WHERE product_name IS NOT NULL AND length(product_name) <= 255),
feed AS (
  SELECT product_id,
         arg_min({'launch_year': launch_year::INTEGER,
                  'base_price_2015': round(base_price_2015, 2)::DECIMAL(10,2),
                  'weight_kg': round(weight_kg, 2)::DECIMAL(5,2),
                  'product_rating': round(rating, 1)::DECIMAL(2,1),
                  'is_prime_eligible': is_prime_eligible}, feed_seq) AS f,
         arg_max({'product_name': product_name, 'category': category, 'subcategory': subcategory,
                  'brand': brand, 'model': model}, feed_seq) AS l
  FROM acc GROUP BY product_id)
SELECT coalesce(p.product_id, feed.product_id) AS product_id,
       CASE WHEN feed.l IS NOT NULL THEN feed.l.product_name ELSE p.product_name END AS product_name,
       CASE WHEN feed.l IS NOT NULL THEN feed.l.category ELSE p.category END AS category,
       CASE WHEN feed.l IS NOT NULL THEN feed.l.subcategory ELSE p.subcategory END AS subcategory,
       CASE WHEN feed.l IS NOT NULL THEN feed.l.brand ELSE p.brand END AS brand,
       CASE WHEN feed.l IS NOT NULL THEN feed.l.model ELSE p.model END AS model,
       CASE WHEN p.product_id IS NOT NULL THEN p.launch_year ELSE feed.f.launch_year END AS launch_year,
       CASE WHEN p.product_id IS NOT NULL THEN p.base_price_2015 ELSE feed.f.base_price_2015 END AS base_price_2015,
       CASE WHEN p.product_id IS NOT NULL THEN p.weight_kg ELSE feed.f.weight_kg END AS weight_kg,
       CASE WHEN p.product_id IS NOT NULL THEN p.product_rating ELSE feed.f.product_rating END AS product_rating,
       CASE WHEN p.product_id IS NOT NULL THEN p.is_prime_eligible ELSE feed.f.is_prime_eligible END AS is_prime_eligible
FROM product_dim p FULL OUTER JOIN feed ON p.product_id = feed.product_id
