-- uses: timed_logins
SELECT DISTINCT * REPLACE (coalesce(nullif(lst_lgin_ip, ''), 'unknown_ip') AS lst_lgin_ip,
                           coalesce(nullif(lst_lgin_dev_id, ''), 'unknown_device') AS lst_lgin_dev_id)
FROM timed_logins
