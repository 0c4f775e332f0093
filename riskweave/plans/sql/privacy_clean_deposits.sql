-- uses: screened_amounts
WITH amounts AS (SELECT DISTINCT raw_value, amount, is_junk FROM screened_amounts),
screened AS (
    SELECT d.* EXCLUDE (linked_fino_a_c_no) REPLACE (a.amount AS fd_amount, b.amount AS lgr_bal, c.amount AS mab),
           nullif(regexp_replace(fd_closure_date, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS closed,
           sha256(nullif(regexp_replace(linked_fino_a_c_no, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''))
               AS account_hash
    FROM deposits d
    LEFT JOIN amounts a ON a.raw_value = fd_amount
    LEFT JOIN amounts b ON b.raw_value = lgr_bal
    LEFT JOIN amounts c ON c.raw_value = mab
    WHERE a.is_junk IS NOT TRUE AND b.is_junk IS NOT TRUE AND c.is_junk IS NOT TRUE
)
SELECT DISTINCT * EXCLUDE (closed) REPLACE (
    CASE WHEN regexp_full_match(closed, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
                                     || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
              AND NOT regexp_matches(closed, '^(.{6})?0000')
         THEN try_cast(regexp_replace(closed, '^(..)/(..)/(....)', '\3-\1-\2') AS TIMESTAMP) END AS fd_closure_date)
FROM screened
