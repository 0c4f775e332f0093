-- Each timed login with how often its user had used its device and its address by then.
-- uses: known_logins
SELECT *, count(device) OVER (PARTITION BY usr_id, device ORDER BY login_timestamp) AS on_device,
       count(ip) OVER (PARTITION BY usr_id, ip ORDER BY login_timestamp) AS on_ip
FROM known_logins WHERE usr_id IS NOT NULL AND login_timestamp IS NOT NULL
