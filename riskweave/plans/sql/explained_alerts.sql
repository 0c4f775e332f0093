-- The live alerts with their ledger ids and the names of their rules.
-- uses: score_alerts
SELECT *, printf('ALERT_%06d', row_number() OVER (ORDER BY account_id, credttm, tblid) - 1) AS alert_id,
       concat_ws(',',
           CASE WHEN rule_high_value = 1 THEN 'rule_high_value' END,
           CASE WHEN rule_rapid_repeat = 1 THEN 'rule_rapid_repeat' END,
           CASE WHEN rule_dormant = 1 THEN 'rule_dormant' END,
           CASE WHEN rule_amount_spike = 1 THEN 'rule_amount_spike' END,
           CASE WHEN rule_velocity = 1 THEN 'rule_velocity' END) AS trigger_rules
FROM score_alerts
