-- uses: score_alerts, read_threshold_configs
SELECT config_id, risk_level,
       CASE WHEN risk_score >= high_threshold THEN 'HIGH'
            WHEN risk_score >= medium_threshold THEN 'MEDIUM' ELSE 'LOW' END AS shadow_risk_level,
       count(*) AS transactions, count(DISTINCT account_id) AS accounts, sum(colltnamt) AS total_amount
FROM score_alerts JOIN read_threshold_configs ON status = 'OK'
GROUP BY ALL
