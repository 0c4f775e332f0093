-- uses: report_cells, detect_header
WITH named AS (
    SELECT report_id, col_no, cell AS raw_name,
           nullif(regexp_replace(replace(lower(
               nullif(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
           ), ' ', '_'), '[^a-z0-9_]', '', 'g'), '') AS column_name,
           list_position(['account_id', 'linked_fino_a_c_no', 'linked_fino_account'], column_name) AS preference
    FROM report_cells JOIN detect_header USING (report_id) WHERE row_no = header_row
)
SELECT report_id, col_no, raw_name, column_name,
       count(*) OVER (PARTITION BY report_id, column_name) > 1 AS is_duplicate,
       coalesce(preference = min(preference) OVER (PARTITION BY report_id), false) AS is_account
FROM named WHERE column_name IS NOT NULL
