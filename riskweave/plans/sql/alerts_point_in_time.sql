-- uses: history_features, ingest_mandates, login_history
WITH habits AS (
    SELECT tblid, coalesce(max(on_device), 0) AS on_device, coalesce(max(on_ip), 0) AS on_ip
    FROM ingest_mandates m LEFT JOIN login_history l ON m.usr_id = l.usr_id AND login_timestamp <= credttm
    GROUP BY tblid
), known_then AS (
    SELECT * REPLACE (
        if(min(colltnamt) OVER so_far < max(colltnamt) OVER so_far,
           (colltnamt - avg(colltnamt) OVER so_far) / stddev_samp(colltnamt) OVER so_far, 0) AS amount_zscore,
        (row_number() OVER (PARTITION BY account_id, colltnamt ORDER BY credttm, tblid) > 3)::INT
            AS recurring_amount_flag,
        on_device AS device_consistency_score, on_ip AS ip_consistency_score)
    FROM history_features JOIN habits USING (tblid)
    WINDOW so_far AS (PARTITION BY account_id ORDER BY credttm, tblid)
),
fired AS (
    SELECT *,
           high_value_flag AS rule_high_value, rapid_repeat_flag AS rule_rapid_repeat, dormant_flag AS rule_dormant,
           (amount_zscore > 3)::INT AS rule_amount_spike, (txn_count_24h_prev > 3)::INT AS rule_velocity,
           (device_consistency_score > 5)::INT AS suppress_device, (ip_consistency_score > 5)::INT AS suppress_ip,
           recurring_amount_flag AS suppress_recurring, (device_consistency_score > 3)::INT AS suppress_auth
    FROM known_then
), scored AS (
    SELECT *, greatest(0, 3 * rule_high_value + 3 * rule_rapid_repeat + 2 * rule_dormant
                          + 3 * rule_amount_spike + 2 * rule_velocity
                          - suppress_device - suppress_ip - suppress_recurring - suppress_auth) AS risk_score
    FROM fired
)
SELECT tblid, transactionid, account_id, credttm, colltnamt,
       amount_zscore, device_consistency_score, ip_consistency_score,
       risk_score,
       CASE WHEN risk_score >= 6 THEN 'HIGH' WHEN risk_score >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN risk_score >= 6 THEN 'STEP_UP_OR_BLOCK'
            WHEN risk_score >= 3 THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS action,
       rule_high_value, rule_rapid_repeat, rule_dormant, rule_amount_spike, rule_velocity,
       suppress_device, suppress_ip, suppress_recurring, suppress_auth
FROM scored
