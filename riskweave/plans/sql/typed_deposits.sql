-- Every raw deposit with its account and principal parsed.
WITH stripped AS (
    SELECT * EXCLUDE (linked_fino_a_c_no) REPLACE (
               nullif(regexp_replace(fd_amount, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS fd_amount),
           nullif(regexp_replace(linked_fino_a_c_no, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS account_id
    FROM deposits
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(fd_amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(fd_amount AS DOUBLE))
         THEN try_cast(fd_amount AS DOUBLE) END AS fd_amount)
FROM stripped
