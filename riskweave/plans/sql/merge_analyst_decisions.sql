-- uses: explained_alerts, latest_decisions
SELECT alert_id, tblid, transactionid, trigger_rules, risk_score, coalesce(decisions, 0) AS decisions, decided_at,
       coalesce(analyst_decision, 'PENDING') AS analyst_decision,
       coalesce(customer_confirmation, 'UNKNOWN') AS customer_confirmation,
       coalesce(final_label, 'unknown_pending') AS final_label
FROM explained_alerts LEFT JOIN latest_decisions USING (transactionid)
