-- The user, time, known device and known address of each clean login.
-- uses: timed_logins
WITH clean AS (
    SELECT DISTINCT * REPLACE (
        nullif(regexp_replace(usr_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS usr_id)
    FROM timed_logins
)
SELECT usr_id, login_timestamp, nullif(nullif(lst_lgin_dev_id, ''), 'unknown_device') AS device,
       nullif(nullif(lst_lgin_ip, ''), 'unknown_ip') AS ip
FROM clean
