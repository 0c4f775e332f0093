-- uses: known_logins
SELECT usr_id, device AS lst_lgin_dev_id, count(*) AS device_count
FROM known_logins WHERE usr_id IS NOT NULL AND device IS NOT NULL GROUP BY ALL
