-- uses: score_alerts, history_alerts
SELECT tblid, a.transactionid, a.account_id, a.credttm, a.colltnamt, a.risk_score, risk_level, action,
       s.risk_score AS previous_risk_score,
       CASE WHEN s.risk_score >= 6 THEN 'HIGH' WHEN s.risk_score >= 3 THEN 'MEDIUM'
            WHEN s.risk_score >= 0 THEN 'LOW' END AS previous_risk_level,
       CASE WHEN s.risk_score IS NULL THEN 'NEW' WHEN s.risk_score <> a.risk_score THEN 'RESCORED'
            ELSE 'UNCHANGED' END AS change
FROM score_alerts a LEFT JOIN history_alerts s USING (tblid)
