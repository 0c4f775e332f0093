-- uses: known_logins
SELECT usr_id, count(DISTINCT device) AS device_count, count(*) AS total_logins
FROM known_logins WHERE usr_id IS NOT NULL GROUP BY ALL
