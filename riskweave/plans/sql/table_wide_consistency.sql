-- uses: device_and_ip_usage
SELECT coalesce(max(logins) FILTER (kind = 'device'), 0) AS device_consistency_score,
       coalesce(max(logins) FILTER (kind = 'ip'), 0) AS ip_consistency_score
FROM device_and_ip_usage
