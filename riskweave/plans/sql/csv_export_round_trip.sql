-- uses: ingest_mandates
SELECT tblid, nullif(transactionid, '') AS transactionid, account_id, credttm, colltnamt, nullif(maxamt, '') AS maxamt,
       nullif(dbtr_nm, '') AS dbtr_nm, nullif(catdesc, '') AS catdesc, nullif(schm_nm, '') AS schm_nm,
       nullif(mnd_status, '') AS mnd_status
FROM ingest_mandates
