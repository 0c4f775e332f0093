-- uses: score_alerts, latest_decisions
WITH labelled AS (SELECT * FROM score_alerts LEFT JOIN latest_decisions USING (transactionid))
SELECT date_trunc('month', credttm)::DATE AS month, rule_name, count(*) FILTER (fires = 1) AS fired,
       count(*) FILTER (fires = 1 AND final_label IN ('fraud', 'genuine')) AS labelled,
       count(*) FILTER (fires = 1 AND final_label = 'fraud') AS frauds,
       frauds / nullif(count(*) FILTER (fires = 1 AND final_label IN ('fraud', 'genuine')), 0) AS rule_precision,
       frauds / nullif(count(*) FILTER (final_label = 'fraud'), 0) AS recall
FROM labelled UNPIVOT (fires FOR rule_name IN (COLUMNS('^rule_')))
GROUP BY month, rule_name
