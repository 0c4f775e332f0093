-- uses: privacy_clean_mandates, privacy_clean_logins, privacy_clean_deposits
WITH counted AS (
    SELECT tblid, transactionid, account_hash, credttm, colltnamt,
           count(*) OVER (PARTITION BY account_hash ORDER BY epoch_us(credttm) RANGE 86399999999 PRECEDING)
           - row_number() OVER (PARTITION BY account_hash, credttm ORDER BY tblid DESC) + 1 AS in_day
    FROM privacy_clean_mandates WHERE account_hash IS NOT NULL
),
devices AS (
    SELECT count(*) AS n FROM privacy_clean_logins WHERE lst_lgin_dev_id <> 'unknown_device' GROUP BY lst_lgin_dev_id
),
addresses AS (SELECT count(*) AS n FROM privacy_clean_logins WHERE lst_lgin_ip <> 'unknown_ip' GROUP BY lst_lgin_ip),
holdings AS (SELECT account_hash, sum(fd_amount) AS held FROM privacy_clean_deposits GROUP BY ALL),
described AS (
    SELECT *, (colltnamt > 200000)::INT AS high_value_flag,
           coalesce(credttm < lag(credttm) OVER in_order + INTERVAL 10 MINUTE, false)::INT AS rapid_repeat_flag,
           coalesce(credttm >= lag(credttm) OVER in_order + INTERVAL 181 DAY, false)::INT AS dormant_flag,
           if(min(colltnamt) OVER account < max(colltnamt) OVER account,
              (colltnamt - avg(colltnamt) OVER account) / stddev_samp(colltnamt) OVER account, 0) AS amount_zscore,
           lag(in_day, 1, 0) OVER in_order AS txn_count_24h_prev,
           (count(*) OVER (PARTITION BY account_hash, colltnamt) > 3)::INT AS recurring_amount_flag,
           (SELECT coalesce(max(n), 0) FROM devices) AS device_consistency_score,
           (SELECT coalesce(max(n), 0) FROM addresses) AS ip_consistency_score
    FROM counted LEFT JOIN holdings USING (account_hash)
    WINDOW account AS (PARTITION BY account_hash), in_order AS (PARTITION BY account_hash ORDER BY credttm, tblid)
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
SELECT tblid, transactionid, account_hash, credttm, colltnamt, coalesce(held, 0) AS total_fd_amount,
       risk_score,
       CASE WHEN risk_score >= 6 THEN 'HIGH' WHEN risk_score >= 3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN risk_score >= 6 THEN 'STEP_UP_OR_BLOCK'
            WHEN risk_score >= 3 THEN 'MANUAL_REVIEW' ELSE 'ALLOW' END AS action,
       rule_high_value, rule_rapid_repeat, rule_dormant, rule_amount_spike, rule_velocity,
       suppress_device, suppress_ip, suppress_recurring, suppress_auth
FROM scored
