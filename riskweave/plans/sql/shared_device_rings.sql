-- uses: user_device_usage
WITH RECURSIVE edges AS (
    SELECT usr_id AS a, min(usr_id) OVER (PARTITION BY lst_lgin_dev_id) AS b, lst_lgin_dev_id FROM user_device_usage
    QUALIFY a <> b
),
ties AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reached(origin, usr_id) AS (
    SELECT a, a FROM ties UNION SELECT origin, b FROM reached JOIN ties ON a = usr_id WHERE b > origin
),
members AS (SELECT usr_id, min(origin) AS ring_id FROM reached GROUP BY usr_id),
devices AS (
    SELECT ring_id, count(DISTINCT lst_lgin_dev_id) AS shared_devices FROM members JOIN edges ON a = usr_id GROUP BY ALL
)
SELECT usr_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_users, shared_devices
FROM members JOIN devices USING (ring_id)
