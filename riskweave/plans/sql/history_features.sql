-- uses: base_features, table_wide_consistency
SELECT *,
       lag(credttm) OVER in_order AS prev_txn_time,
       lag(txn_count_24h, 1, 0) OVER in_order AS txn_count_24h_prev,
       lag(txn_count_7d, 1, 0) OVER in_order AS txn_count_7d_prev,
       (row_number() OVER in_order = 1)::INT AS cold_start_user,
       (SELECT device_consistency_score FROM table_wide_consistency) AS device_consistency_score,
       (SELECT ip_consistency_score FROM table_wide_consistency) AS ip_consistency_score,
       (count(*) OVER (PARTITION BY account_id, colltnamt) > 3)::INT AS recurring_amount_flag,
       (SELECT device_consistency_score > 3 FROM table_wide_consistency)::INT AS strong_auth_flag
FROM base_features
WINDOW in_order AS (PARTITION BY account_id ORDER BY credttm, tblid)
