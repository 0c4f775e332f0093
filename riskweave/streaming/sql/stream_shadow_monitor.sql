-- uses: stream_alerts_on_arrival, read_threshold_configs
SELECT config_id, date_trunc('hour', credttm) AS hour_start, count(*) AS total_txn,
       count(*) FILTER (risk_score >= high_threshold) AS high_alerts,
       count(*) FILTER (risk_score >= medium_threshold AND risk_score < high_threshold) AS medium_alerts,
       (high_alerts + medium_alerts) / total_txn AS alert_rate
FROM stream_alerts_on_arrival JOIN read_threshold_configs ON status = 'OK'
GROUP BY config_id, hour_start
