-- The filled cells under a name in the usable listings.
-- uses: report_cells, detect_header, normalize_report_columns
WITH usable AS (
    SELECT report_id FROM normalize_report_columns GROUP BY report_id
    HAVING bool_or(is_account) AND bool_or(column_name = 'fd_amount') AND NOT bool_or(is_duplicate)
)
SELECT report_id, row_no, if(is_account, 'account_id', column_name) AS field, cell
FROM report_cells JOIN usable USING (report_id) JOIN detect_header USING (report_id)
JOIN normalize_report_columns USING (report_id, col_no)
WHERE row_no > header_row AND cell <> ''
