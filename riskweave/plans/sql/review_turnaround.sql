-- uses: score_alerts
WITH labelled AS (
    SELECT *, lower(nullif(regexp_replace(final_label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS label
    FROM analyst_decisions
), reviews AS (
    SELECT transactionid, min(decided_at) AS decided,
           count(DISTINCT label) FILTER (label IN ('fraud', 'genuine')) AS opinions
    FROM labelled GROUP BY ALL
)
SELECT date_trunc('month', credttm)::DATE AS month, risk_level, count(*) AS transactions, count(opinions) AS reviewed,
       count(*) FILTER (opinions = 2) AS contested,
       count(*) FILTER (decided <= credttm + INTERVAL 24 HOUR) AS decided_within_24h,
       avg((epoch_us(decided) - epoch_us(credttm)) / 3.6e9) AS mean_hours_to_decision
FROM score_alerts LEFT JOIN reviews USING (transactionid)
GROUP BY ALL
