-- Every raw mandate with its account, user, time and amount parsed.
WITH stripped AS (
    SELECT * EXCLUDE (dbtr_accno) REPLACE (
               nullif(regexp_replace(credttm, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS credttm,
               nullif(regexp_replace(translate(colltnamt, ',₹', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
                   AS colltnamt,
               nullif(regexp_replace(usr_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS usr_id),
           nullif(regexp_replace(dbtr_accno, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS account_id
    FROM mandates
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(credttm, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
                                     || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
              AND NOT regexp_matches(credttm, '^(.{6})?0000')
         THEN try_cast(regexp_replace(credttm, '^(..)/(..)/(....)', '\3-\1-\2') AS TIMESTAMP) END AS credttm,
    CASE WHEN regexp_full_match(colltnamt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(colltnamt AS DOUBLE))
         THEN try_cast(colltnamt AS DOUBLE) END AS colltnamt)
FROM stripped
