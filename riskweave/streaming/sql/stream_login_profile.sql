-- uses: login_profile, user_consistency_scores
SELECT usr_id, total_logins, device_count, device_consistency_score, ip_consistency_score, strong_auth_flag
FROM login_profile JOIN user_consistency_scores USING (usr_id)
