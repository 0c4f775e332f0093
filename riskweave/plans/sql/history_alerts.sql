-- The scores that the mandates had before the delivery.
-- uses: clean_history, table_wide_consistency
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY account_id ORDER BY epoch_us(credttm) RANGE 86399999999 PRECEDING)
              - row_number() OVER (PARTITION BY account_id, credttm ORDER BY tblid DESC) + 1 AS in_day
    FROM clean_history
), described AS (
    SELECT *, (colltnamt > 200000)::INT AS high_value_flag,
           coalesce(credttm < lag(credttm) OVER in_order + INTERVAL 10 MINUTE, false)::INT AS rapid_repeat_flag,
           coalesce(credttm >= lag(credttm) OVER in_order + INTERVAL 181 DAY, false)::INT AS dormant_flag,
           if(min(colltnamt) OVER account < max(colltnamt) OVER account,
              (colltnamt - avg(colltnamt) OVER account) / stddev_samp(colltnamt) OVER account, 0) AS amount_zscore,
           lag(in_day, 1, 0) OVER in_order AS txn_count_24h_prev,
           (count(*) OVER (PARTITION BY account_id, colltnamt) > 3)::INT AS recurring_amount_flag
    FROM counted JOIN table_wide_consistency ON true
    WINDOW account AS (PARTITION BY account_id), in_order AS (PARTITION BY account_id ORDER BY credttm, tblid)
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
SELECT * FROM scored
