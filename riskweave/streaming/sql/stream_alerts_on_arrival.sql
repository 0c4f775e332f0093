-- uses: ingest_mandates, table_wide_consistency
WITH earlier AS (
    SELECT m.tblid, max(e.credttm, 4) AS times
    FROM ingest_mandates m JOIN ingest_mandates e USING (account_id)
    WHERE e.tblid < m.tblid AND e.credttm <= m.credttm
    GROUP BY m.tblid
), described AS (
    SELECT *, (colltnamt > 200000)::INT AS high_value_flag,
           coalesce(credttm < times[1] + INTERVAL 10 MINUTE, false)::INT AS rapid_repeat_flag,
           coalesce(credttm >= times[1] + INTERVAL 181 DAY, false)::INT AS dormant_flag,
           if(min(colltnamt) OVER arrived < max(colltnamt) OVER arrived,
              (colltnamt - avg(colltnamt) OVER arrived) / stddev_samp(colltnamt) OVER arrived, 0) AS amount_zscore,
           if(times[4] > times[1] - INTERVAL 24 HOUR, 4, 0) AS txn_count_24h_prev,
           (row_number() OVER (PARTITION BY account_id, colltnamt ORDER BY tblid) > 3)::INT AS recurring_amount_flag
    FROM ingest_mandates LEFT JOIN earlier USING (tblid) JOIN table_wide_consistency ON true
    WINDOW arrived AS (PARTITION BY account_id ORDER BY tblid)
),
fired AS (
    SELECT *,
           high_value_flag AS rule_high_value, rapid_repeat_flag AS rule_rapid_repeat, dormant_flag AS rule_dormant,
           (amount_zscore > 3)::INT AS rule_amount_spike, (txn_count_24h_prev > 3)::INT AS rule_velocity,
           (device_consistency_score > 5)::INT AS suppress_device, (ip_consistency_score > 5)::INT AS suppress_ip,
           recurring_amount_flag AS suppress_recurring, (device_consistency_score > 3)::INT AS suppress_auth
    FROM described
), scored AS (
    SELECT *, greatest(0, 3 * rule_high_value + 3 * rule_rapid_repeat + 2 * rule_dormant
                          + 3 * rule_amount_spike + 2 * rule_velocity
                          - suppress_device - suppress_ip - suppress_recurring - suppress_auth) AS risk_score
    FROM fired
)
SELECT tblid, transactionid, account_id, credttm, colltnamt,
       risk_score,
       CASE WHEN risk_score >= 6 THEN 'HIGH' WHEN risk_score >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN risk_score >= 6 THEN 'STEP_UP_OR_BLOCK'
            WHEN risk_score >= 3 THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS action,
       rule_high_value, rule_rapid_repeat, rule_dormant, rule_amount_spike, rule_velocity,
       suppress_device, suppress_ip, suppress_recurring, suppress_auth
FROM scored
