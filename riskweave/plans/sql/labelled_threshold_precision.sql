-- uses: merge_analyst_decisions, threshold_pairs
SELECT high_threshold, medium_threshold, count(final_label) AS labelled,
       count(*) FILTER (final_label = 'fraud' AND risk_score >= medium_threshold) AS true_positives,
       count(*) FILTER (final_label = 'genuine' AND risk_score >= medium_threshold) AS false_positives,
       count(*) FILTER (final_label = 'fraud' AND risk_score < medium_threshold) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       count(*) FILTER (final_label = 'fraud' AND risk_score >= high_threshold)
       / nullif(count(*) FILTER (risk_score >= high_threshold), 0) AS block_precision
FROM threshold_pairs LEFT JOIN merge_analyst_decisions ON final_label IN ('fraud', 'genuine')
GROUP BY high_threshold, medium_threshold
