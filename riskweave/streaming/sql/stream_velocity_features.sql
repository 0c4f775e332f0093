-- uses: history_features
SELECT tblid, account_id, credttm, txn_count_24h, txn_count_7d, txn_count_24h_prev, txn_count_7d_prev,
       time_diff_minutes, rapid_repeat_flag, dormant_flag
FROM history_features
