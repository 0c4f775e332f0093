-- uses: explained_alerts
SELECT trigger_rules, count(*) AS transactions, count(DISTINCT account_id) AS accounts, sum(colltnamt) AS total_amount,
       count(*) FILTER (risk_level = 'HIGH') AS high_alerts, count(*) FILTER (risk_level = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (risk_level = 'LOW') AS low_alerts
FROM explained_alerts GROUP BY ALL
