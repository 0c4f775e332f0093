-- uses: alerts_point_in_time, threshold_pairs
WITH trials AS (
    SELECT date_trunc('month', credttm)::DATE AS month, high_threshold, medium_threshold, count(*) AS n,
           count(*) FILTER (risk_score >= high_threshold) AS high,
           count(*) FILTER (risk_score >= medium_threshold AND risk_score < high_threshold) AS medium
    FROM alerts_point_in_time JOIN threshold_pairs ON true
    GROUP BY ALL
), chosen AS (
    SELECT t.month, high_threshold, medium_threshold, t.high, t.medium, sum(e.high + e.medium) / sum(e.n) AS tuned_rate
    FROM trials t JOIN trials e USING (high_threshold, medium_threshold)
    WHERE e.month < t.month
    GROUP BY t.month, high_threshold, medium_threshold, t.high, t.medium
    HAVING tuned_rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY t.month ORDER BY sum(e.high + 2 * e.medium), tuned_rate, high_threshold, medium_threshold) = 1
)
SELECT month, n AS total_txn, high_threshold, medium_threshold, tuned_rate AS tuned_alert_rate, high AS high_alerts,
       medium AS medium_alerts, (high + medium) / n AS alert_rate, alert_rate + medium / n AS noise_score
FROM (SELECT DISTINCT month, n FROM trials) LEFT JOIN chosen USING (month)
