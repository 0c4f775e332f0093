-- uses: merge_analyst_decisions, history_alerts
WITH previous AS (
    SELECT tblid, risk_score AS previous_risk_score,
           printf('ALERT_%06d', row_number() OVER (ORDER BY account_id, credttm, tblid) - 1) AS previous_alert_id,
           concat_ws(',',
               if(rule_high_value = 1, 'rule_high_value', NULL), if(rule_rapid_repeat = 1, 'rule_rapid_repeat', NULL),
               if(rule_dormant = 1, 'rule_dormant', NULL), if(rule_amount_spike = 1, 'rule_amount_spike', NULL),
               if(rule_velocity = 1, 'rule_velocity', NULL)) AS previous_rules
    FROM history_alerts
)
SELECT ledger.*, previous_alert_id, previous_risk_score,
       CASE WHEN previous_alert_id IS NULL THEN 'NEW'
            WHEN previous_risk_score <> risk_score OR previous_rules <> trigger_rules THEN 'RESCORED'
            ELSE 'UNCHANGED' END AS change
FROM merge_analyst_decisions ledger LEFT JOIN previous USING (tblid)
