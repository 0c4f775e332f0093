-- uses: typed_mandates, ingest_mandates
WITH copies AS (SELECT tblid, transactionid, dbtr_accno, credttm, colltnamt, count(*) AS n FROM mandates GROUP BY ALL),
classified AS (
    SELECT DISTINCT t.tblid, k.tblid AS kept,
           CASE WHEN t.account_id IS NULL THEN 'NO_ACCOUNT' WHEN t.credttm IS NULL THEN 'BAD_TIME'
                WHEN t.colltnamt IS NULL THEN 'BAD_AMOUNT' WHEN k.tblid < t.tblid THEN 'REPEATED_ID'
                ELSE 'REPEATED_ROW' END AS reason
    FROM typed_mandates t LEFT JOIN ingest_mandates k ON t.transactionid IS NOT DISTINCT FROM k.transactionid
)
SELECT tblid, transactionid, dbtr_accno, credttm, colltnamt, reason,
       n - (reason = 'REPEATED_ROW')::INT AS rejected_rows,
       CASE WHEN reason LIKE 'REPEATED%' THEN kept END AS kept_tblid
FROM copies JOIN classified USING (tblid)
WHERE reason <> 'REPEATED_ROW' OR n > 1
