SELECT src_row, CASE WHEN (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')) THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(order_date, '%d.%m.%Y')::DATE END) END AS order_date FROM txn_raw
