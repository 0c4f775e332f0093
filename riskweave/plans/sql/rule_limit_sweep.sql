-- uses: history_features, score_alerts
WITH trials AS (
    SELECT rule_name, weight, unnest(limits) AS trial_limit
    FROM (VALUES ('rule_high_value', 3, [100000, 200000, 400000]), ('rule_rapid_repeat', 3, [5, 10, 20]),
                 ('rule_dormant', 2, [90, 180, 360]), ('rule_amount_spike', 3, [2, 3, 4]),
                 ('rule_velocity', 2, [2, 3, 6])) t(rule_name, weight, limits)
), tried AS (
    SELECT rule_name, trial_limit, risk_level,
           CASE rule_name
               WHEN 'rule_high_value' THEN h.colltnamt > trial_limit
               WHEN 'rule_rapid_repeat' THEN cold_start_user = 0 AND time_diff_minutes < trial_limit
               WHEN 'rule_dormant' THEN days_since_last_txn > trial_limit
               WHEN 'rule_amount_spike' THEN amount_zscore > trial_limit
               ELSE txn_count_24h_prev > trial_limit END AS fires,
           CASE rule_name
               WHEN 'rule_high_value' THEN rule_high_value WHEN 'rule_rapid_repeat' THEN rule_rapid_repeat
               WHEN 'rule_dormant' THEN rule_dormant WHEN 'rule_amount_spike' THEN rule_amount_spike
               ELSE rule_velocity END AS fired_live,
           3 * rule_high_value + 3 * rule_rapid_repeat + 2 * rule_dormant
           + 3 * rule_amount_spike + 2 * rule_velocity + weight * (fires::INT - fired_live)
           - suppress_device - suppress_ip - suppress_recurring - suppress_auth AS score,
           CASE WHEN score >= 6 THEN 'HIGH' WHEN score >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS trial_level
    FROM trials LEFT JOIN (history_features h JOIN score_alerts USING (tblid)) ON true
)
SELECT rule_name, trial_limit, count(*) FILTER (fires) AS fired,
       count(*) FILTER (trial_level = 'HIGH') AS high_alerts, count(*) FILTER (trial_level = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (trial_level <> risk_level) AS level_changes
FROM tried GROUP BY ALL
