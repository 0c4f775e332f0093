-- uses: score_alerts, alerts_user_scope, latest_decisions
WITH scoped AS (
    SELECT 'global' AS scope, * FROM score_alerts UNION ALL BY NAME SELECT 'user' AS scope, * FROM alerts_user_scope
), balanced AS (
    SELECT *, suppress_device + suppress_ip + suppress_recurring + suppress_auth AS "all",
           3 * rule_high_value + 3 * rule_rapid_repeat + 2 * rule_dormant
           + 3 * rule_amount_spike + 2 * rule_velocity - "all" AS balance
    FROM scoped LEFT JOIN latest_decisions USING (transactionid)
)
SELECT scope, suppressor, count(*) FILTER (relief > 0) AS fired,
       count(*) FILTER (risk_level = 'LOW' AND balance + relief >= 3) AS alerts_prevented,
       count(*) FILTER (risk_level <> 'HIGH' AND balance + relief >= 6) AS blocks_prevented,
       count(*) FILTER (risk_level = 'LOW' AND balance + relief >= 3 AND final_label = 'fraud') AS frauds_hidden
FROM balanced
UNPIVOT (relief FOR suppressor IN (suppress_device, suppress_ip, suppress_recurring, suppress_auth, "all"))
GROUP BY ALL
