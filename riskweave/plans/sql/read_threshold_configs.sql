WITH objects AS (
    SELECT config_id,
           CASE WHEN json_valid(config_json) AND regexp_matches(config_json, '^\s*\{') THEN config_json END AS body
    FROM threshold_configs
), numbers AS (
    SELECT config_id, body, try_cast((body -> 'high_threshold')::VARCHAR AS DOUBLE) AS high,
           try_cast((body -> 'medium_threshold')::VARCHAR AS DOUBLE) AS medium
    FROM objects
)
SELECT config_id, CASE WHEN high = floor(high) THEN try_cast(high AS INT) END AS high_threshold,
       CASE WHEN medium = floor(medium) THEN try_cast(medium AS INT) END AS medium_threshold,
       CASE WHEN body IS NULL THEN 'MALFORMED'
            WHEN high_threshold IS NULL OR medium_threshold IS NULL THEN 'INCOMPLETE'
            WHEN medium_threshold >= high_threshold THEN 'UNORDERED' ELSE 'OK' END AS status
FROM numbers
