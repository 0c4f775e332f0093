-- uses: ingest_mandates
SELECT tblid, transactionid, account_id, credttm, colltnamt, usr_id FROM ingest_mandates
