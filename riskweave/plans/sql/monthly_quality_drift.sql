-- uses: ingest_mandates
WITH texts AS (SELECT date_trunc('month', credttm)::DATE AS month, COLUMNS(*)::VARCHAR FROM ingest_mandates),
profile AS (
    SELECT month, column_name, count(*) AS row_count, 100 * (count(*) - count(cell)) / count(*) AS null_percent,
           count(DISTINCT cell) AS unique_count
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (month))))
    GROUP BY ALL
)
SELECT p.*, q.null_percent AS previous_null_percent
FROM profile p LEFT JOIN profile q ON p.column_name = q.column_name AND p.month = q.month + INTERVAL 1 MONTH
