-- The clean table as it stood before the delivery.
-- uses: typed_mandates
WITH stamped AS (
    SELECT *, nullif(regexp_replace(requestreceivedtime, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS received
    FROM typed_mandates
)
SELECT tblid, transactionid, account_id, credttm, colltnamt FROM stamped
WHERE account_id IS NOT NULL AND credttm IS NOT NULL AND colltnamt IS NOT NULL
  AND CASE WHEN regexp_full_match(received, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
                                       || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                AND NOT regexp_matches(received, '^(.{6})?0000')
           THEN try_cast(regexp_replace(received, '^(..)/(..)/(....)', '\3-\1-\2') AS TIMESTAMP) END < '2025-12-01'
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY tblid) = 1
