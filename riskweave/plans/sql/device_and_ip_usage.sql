-- uses: known_logins
SELECT kind, value, count(*) AS logins, count(DISTINCT usr_id) AS users,
       count(*) = max(count(*)) OVER (PARTITION BY kind) AS is_busiest
FROM known_logins UNPIVOT (value FOR kind IN (device, ip))
GROUP BY kind, value
