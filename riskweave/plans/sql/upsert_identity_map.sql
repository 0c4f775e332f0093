-- uses: ingest_mandates, clean_history
WITH stored AS (SELECT DISTINCT account_id, rank() OVER (ORDER BY account_id) - 1 AS n FROM clean_history),
added AS (
    SELECT account_id, row_number() OVER (ORDER BY account_id) + (SELECT coalesce(max(n), -1) FROM stored) AS n
    FROM (SELECT account_id FROM ingest_mandates EXCEPT SELECT account_id FROM stored)
)
SELECT account_id, printf('CUST_%06d', n) AS canonical_customer_id, false AS is_new FROM stored
UNION ALL SELECT account_id, printf('CUST_%06d', n), true FROM added
