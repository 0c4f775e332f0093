-- uses: ingest_mandates, clean_history
SELECT m.tblid, m.transactionid, m.account_id, m.credttm, m.colltnamt,
       CASE WHEN h.tblid IS NULL THEN 'INSERTED' WHEN h.tblid <> m.tblid THEN 'REPLACED' ELSE 'KEPT' END AS change
FROM ingest_mandates m LEFT JOIN clean_history h ON m.transactionid IS NOT DISTINCT FROM h.transactionid
