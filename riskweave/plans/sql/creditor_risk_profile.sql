-- uses: score_alerts, ingest_mandates, latest_decisions
SELECT nullif(regexp_replace(utilcode, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS creditor,
       count(*) AS total_txn, count(DISTINCT account_id) AS accounts, sum(colltnamt) AS total_amount,
       count(*) FILTER (risk_level = 'HIGH') AS high_alerts, count(*) FILTER (risk_level = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (final_label IN ('fraud', 'genuine')) AS labelled,
       count(*) FILTER (final_label = 'fraud') / nullif(labelled, 0) AS fraud_rate,
       (high_alerts + medium_alerts) / total_txn AS alert_rate
FROM score_alerts JOIN (SELECT tblid, utilcode FROM ingest_mandates) USING (tblid)
LEFT JOIN latest_decisions USING (transactionid)
GROUP BY creditor
