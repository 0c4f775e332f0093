-- uses: ingest_mandates
WITH smaller AS (
    SELECT tblid, transactionid, account_id, credttm, colltnamt, round(colltnamt * 100) AS paise
    FROM ingest_mandates WHERE colltnamt > 0 AND colltnamt <= 200000
)
SELECT m.tblid, m.transactionid, account_id, m.credttm, m.colltnamt, sum(e.paise) / 100 AS amount_24h
FROM smaller m JOIN smaller e USING (account_id)
WHERE e.credttm > m.credttm - INTERVAL 24 HOUR AND (e.credttm, e.tblid) <= (m.credttm, m.tblid)
GROUP BY ALL
HAVING sum(e.paise) > 20000000 AND sum(e.paise) - any_value(m.paise) <= 20000000
