-- uses: listed_values
WITH typed AS (
    SELECT *, nullif(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS t,
           CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(t AS DOUBLE))
                THEN try_cast(t AS DOUBLE) END AS amount,
           CASE field WHEN 'account_id' THEN t WHEN 'fd_amount' THEN amount::VARCHAR ELSE cell END AS content
    FROM listed_values
), records AS (
    SELECT report_id, row_no,
           map_from_entries(list((field, content) ORDER BY field) FILTER (content IS NOT NULL)) AS fields
    FROM typed GROUP BY report_id, row_no
)
SELECT report_id, min(row_no) AS row_no, fields['fd_a_c_no_in_ssfb'] AS fd_a_c_no_in_ssfb,
       fields['account_id'] AS account_id, fields['linked_fino_a_c_cif'] AS linked_fino_a_c_cif,
       fields['fd_amount']::DOUBLE AS fd_amount
FROM records GROUP BY report_id, fields
