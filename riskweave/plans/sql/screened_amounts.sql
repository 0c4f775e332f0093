-- Each amount as it was written, with its number and whether strict parsing refuses it.
WITH written AS (
    SELECT 'mandate' AS dataset, column_name, raw_value
    FROM mandates UNPIVOT (raw_value FOR column_name IN (colltnamt, maxamt))
    UNION ALL
    SELECT 'fd', column_name, raw_value FROM deposits UNPIVOT (raw_value FOR column_name IN (fd_amount, lgr_bal, mab))
), bare AS (
    SELECT *,
           nullif(regexp_replace(translate(raw_value, ',₹', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS t
    FROM written
)
SELECT dataset, column_name, raw_value,
       CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(t AS DOUBLE))
            THEN try_cast(t AS DOUBLE) END AS amount,
       amount IS NULL AND coalesce(lower(t), 'nan') <> 'nan' AS is_junk
FROM bare
