-- uses: screened_amounts
WITH amounts AS (SELECT DISTINCT raw_value, amount, is_junk FROM screened_amounts),
screened AS (
    SELECT m.* EXCLUDE (cvv, pin, cardno, aadhaarno, expiry, dbtr_accno) REPLACE (
               a.amount AS colltnamt, b.amount AS maxamt,
               nullif(regexp_replace(credttm, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS credttm,
               upper(regexp_replace(mnd_status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS mnd_status),
           sha256(nullif(regexp_replace(dbtr_accno, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS account_hash
    FROM mandates m LEFT JOIN amounts a ON a.raw_value = colltnamt LEFT JOIN amounts b ON b.raw_value = maxamt
    WHERE a.is_junk IS NOT TRUE AND b.is_junk IS NOT TRUE
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(credttm, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
                                         || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                  AND NOT regexp_matches(credttm, '^(.{6})?0000')
             THEN try_cast(regexp_replace(credttm, '^(..)/(..)/(....)', '\3-\1-\2') AS TIMESTAMP) END AS credttm,
        nullif(mnd_status, '') AS mnd_status)
    FROM screened
)
SELECT * FROM typed WHERE credttm IS NOT NULL AND colltnamt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY tblid) = 1
