-- uses: known_logins
WITH counted AS (
    SELECT usr_id, count(device) OVER (PARTITION BY usr_id, device) AS on_device,
           count(ip) OVER (PARTITION BY usr_id, ip) AS on_ip
    FROM known_logins WHERE usr_id IS NOT NULL
)
SELECT usr_id, max(on_device) AS device_consistency_score, max(on_ip) AS ip_consistency_score,
       (max(on_device) > 3)::INT AS strong_auth_flag
FROM counted GROUP BY usr_id
