-- uses: score_alerts
WITH daily AS (
    SELECT credttm::DATE AS day, count(*) AS total_txn, count(*) FILTER (risk_level = 'HIGH') AS high_alerts,
           count(*) FILTER (risk_level = 'MEDIUM') AS medium_alerts,
           count(DISTINCT account_id) FILTER (risk_level <> 'LOW') AS alerted_accounts
    FROM score_alerts GROUP BY ALL
)
SELECT *, (high_alerts + medium_alerts) / total_txn AS alert_rate,
       alert_rate + medium_alerts / total_txn AS noise_score,
       (sum(medium_alerts) OVER (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS reviews_7d
FROM daily
