-- uses: alerts_user_scope
WITH cases AS (
    SELECT *, credttm::DATE AS day, count(*) OVER (PARTITION BY day, account_id) AS account_alerts
    FROM alerts_user_scope WHERE risk_level <> 'LOW'
    QUALIFY row_number() OVER (PARTITION BY day, account_id ORDER BY risk_score DESC, colltnamt DESC, tblid) = 1
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY risk_score DESC, colltnamt DESC, tblid))::INT AS queue_rank,
       account_id, tblid, colltnamt, risk_score, action,
       concat_ws(',',
           CASE WHEN rule_high_value = 1 THEN 'rule_high_value' END,
           CASE WHEN rule_rapid_repeat = 1 THEN 'rule_rapid_repeat' END,
           CASE WHEN rule_dormant = 1 THEN 'rule_dormant' END,
           CASE WHEN rule_amount_spike = 1 THEN 'rule_amount_spike' END,
           CASE WHEN rule_velocity = 1 THEN 'rule_velocity' END) AS trigger_rules,
       account_alerts
FROM cases QUALIFY queue_rank <= 10
