-- uses: ingest_logins, ingest_mandates, ingest_deposits
WITH login_cells AS (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM ingest_logins),
mandate_cells AS (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM ingest_mandates),
deposit_cells AS (SELECT {'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))} FROM ingest_deposits),
cells AS (
    SELECT 'login' AS dataset, * FROM (UNPIVOT login_cells ON COLUMNS(*) INTO NAME "column" VALUE cell)
    UNION ALL SELECT 'mandate', * FROM (UNPIVOT mandate_cells ON COLUMNS(*) INTO NAME "column" VALUE cell)
    UNION ALL SELECT 'fd', * FROM (UNPIVOT deposit_cells ON COLUMNS(*) INTO NAME "column" VALUE cell)
), typed AS (
    SELECT dataset, "column",
           if(cell.type = 'DOUBLE', nullif(regexp_replace(cell.text, '^-0\.0$', '0.0'), 'nan'), cell.text) AS content,
           CASE cell.type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                          ELSE lower(cell.type) END AS dtype
    FROM cells
)
SELECT dataset, "column", 100 * (count(*) - count(content)) / count(*) AS null_percent,
       count(DISTINCT content) AS unique_count, dtype
FROM typed GROUP BY ALL
