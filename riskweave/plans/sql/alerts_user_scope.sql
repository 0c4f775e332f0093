-- uses: history_features, ingest_mandates, user_consistency_scores
WITH by_user AS (
    SELECT h.* REPLACE (coalesce(u.device_consistency_score, 0) AS device_consistency_score,
                        coalesce(u.ip_consistency_score, 0) AS ip_consistency_score),
           usr_id
    FROM history_features h JOIN ingest_mandates USING (tblid) LEFT JOIN user_consistency_scores u USING (usr_id)
),
fired AS (
    SELECT *,
           high_value_flag AS rule_high_value, rapid_repeat_flag AS rule_rapid_repeat, dormant_flag AS rule_dormant,
           (amount_zscore > 3)::INT AS rule_amount_spike, (txn_count_24h_prev > 3)::INT AS rule_velocity,
           (device_consistency_score > 5)::INT AS suppress_device, (ip_consistency_score > 5)::INT AS suppress_ip,
           recurring_amount_flag AS suppress_recurring, (device_consistency_score > 3)::INT AS suppress_auth
    FROM by_user
), scored AS (
    SELECT *, greatest(0, 3 * rule_high_value + 3 * rule_rapid_repeat + 2 * rule_dormant
                          + 3 * rule_amount_spike + 2 * rule_velocity
                          - suppress_device - suppress_ip - suppress_recurring - suppress_auth) AS risk_score
    FROM fired
)
SELECT tblid, transactionid, account_id, credttm, colltnamt, usr_id, device_consistency_score, ip_consistency_score,
       risk_score,
       CASE WHEN risk_score >= 6 THEN 'HIGH' WHEN risk_score >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN risk_score >= 6 THEN 'STEP_UP_OR_BLOCK'
            WHEN risk_score >= 3 THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS action,
       rule_high_value, rule_rapid_repeat, rule_dormant, rule_amount_spike, rule_velocity,
       suppress_device, suppress_ip, suppress_recurring, suppress_auth
FROM scored
