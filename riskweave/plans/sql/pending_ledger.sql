-- The new ledger, without the time of the run.
-- uses: explained_alerts
SELECT alert_id, tblid, transactionid, trigger_rules, risk_score, 'PENDING' AS analyst_decision,
       'UNKNOWN' AS customer_confirmation, 'unknown_pending' AS final_label
FROM explained_alerts
