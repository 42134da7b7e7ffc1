WITH lines AS (
  SELECT DISTINCT ON (src_row) customer_id, customer_state AS state, customer_tier AS tier,
         customer_spending_tier AS customer_segment, ingest_ts, src_row
  FROM txn_raw),
known AS (
  SELECT * FROM lines
  WHERE customer_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') AND state NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') AND tier NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') AND customer_segment NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')),
compared AS (
  SELECT *, lag((state, tier, customer_segment)) OVER (PARTITION BY customer_id ORDER BY ingest_ts, src_row) AS before
  FROM known),
changes AS (SELECT * FROM compared WHERE before IS DISTINCT FROM (state, tier, customer_segment)),
numbered AS (
  SELECT customer_id, (row_number() OVER w)::INTEGER AS version, state, tier, customer_segment,
         ingest_ts AS valid_from, lead(ingest_ts) OVER w AS valid_to
  FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_ts, src_row))
SELECT *, valid_to IS NULL AS is_current FROM numbered
