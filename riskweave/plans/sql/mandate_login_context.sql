-- uses: ingest_mandates, login_history
SELECT tblid, m.usr_id, credttm, login_timestamp AS last_login_time, device AS last_device,
       coalesce(on_device, 0) AS device_logins,
       count(*) FILTER (login_timestamp > credttm - INTERVAL 24 HOUR) OVER (PARTITION BY tblid) AS logins_24h
FROM ingest_mandates m LEFT JOIN login_history l ON m.usr_id = l.usr_id AND login_timestamp <= credttm
QUALIFY row_number() OVER (PARTITION BY tblid ORDER BY login_timestamp DESC, device NULLS LAST) = 1
