-- uses: base_features
WITH numbered AS (
    SELECT *, sum(1 - rapid_repeat_flag) OVER (PARTITION BY account_id ORDER BY credttm, tblid) AS burst
    FROM base_features
)
SELECT account_id, min(credttm) AS burst_start, max(credttm) AS burst_end, count(*) AS txn_count,
       sum(colltnamt) AS total_amount
FROM numbered GROUP BY account_id, burst HAVING count(*) > 1
