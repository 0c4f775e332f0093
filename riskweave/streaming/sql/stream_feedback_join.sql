-- uses: ingest_mandates, latest_decisions
SELECT tblid, transactionid, account_id, credttm, colltnamt, decisions, decided_at,
       coalesce(analyst_decision, 'PENDING') AS analyst_decision,
       coalesce(final_label, 'unknown_pending') AS final_label,
       (epoch_us(first_decided_at) - epoch_us(credttm)) / 3.6e9 AS hours_to_first_decision
FROM ingest_mandates JOIN latest_decisions USING (transactionid)
