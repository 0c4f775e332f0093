-- uses: ingest_mandates
SELECT account_id, colltnamt, count(*) AS amount_freq FROM ingest_mandates GROUP BY ALL HAVING count(*) > 3
