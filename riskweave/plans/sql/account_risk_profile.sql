-- uses: score_alerts, canonical_customer_id, deposit_summary, clean_links, login_profile
WITH activity AS (
    SELECT account_id, count(*) AS txn_count, sum(colltnamt) AS total_amount, min(credttm) AS first_txn_time,
           max(credttm) AS last_txn_time, count(*) FILTER (risk_level = 'HIGH') AS high_alerts,
           count(*) FILTER (risk_level = 'MEDIUM') AS medium_alerts, max(risk_score) AS max_risk_score,
           first(tblid ORDER BY risk_score DESC, tblid) AS riskiest_tblid
    FROM score_alerts GROUP BY ALL
), operated AS (
    SELECT account_id, count(*) AS users, sum(total_logins)::BIGINT AS visits
    FROM clean_links JOIN login_profile USING (usr_id) GROUP BY ALL
)
SELECT account_id, canonical_customer_id, activity.* EXCLUDE (account_id),
       coalesce(total_fd_amount, 0) AS total_fd_amount, coalesce(users, 0) AS linked_users,
       coalesce(visits, 0) AS total_logins
FROM activity JOIN canonical_customer_id USING (account_id)
LEFT JOIN deposit_summary USING (account_id) LEFT JOIN operated USING (account_id)
