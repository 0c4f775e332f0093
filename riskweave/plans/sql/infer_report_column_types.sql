-- uses: report_cells, detect_header, normalize_report_columns
WITH below AS (
    SELECT report_id, col_no, nullif(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS t
    FROM report_cells JOIN detect_header USING (report_id) WHERE row_no > header_row
)
SELECT report_id, col_no, column_name, count(t) AS value_count,
       count(CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND isfinite(try_cast(t AS DOUBLE))
                  THEN try_cast(t AS DOUBLE) END) AS number_count,
       count(CASE WHEN regexp_full_match(t, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'
                                              || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                       AND NOT regexp_matches(t, '^(.{6})?0000')
                  THEN try_cast(regexp_replace(t, '^(..)/(..)/(....)', '\3-\1-\2') AS TIMESTAMP) END) AS time_count,
       CASE WHEN value_count = 0 THEN 'empty' WHEN bool_or(regexp_full_match(t, '0\d+')) THEN 'string'
            WHEN bool_and(regexp_full_match(t, '[+-]?\d{1,18}')) THEN 'bigint'
            WHEN number_count = value_count THEN 'double' WHEN time_count = value_count THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM normalize_report_columns LEFT JOIN below USING (report_id, col_no)
GROUP BY report_id, col_no, column_name
