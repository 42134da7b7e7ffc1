SELECT src_row, list_transform(regexp_extract_all(delivery_days, '[0-9]+'), lambda x: TRY_CAST(x AS BIGINT)) AS numbers FROM txn_raw
