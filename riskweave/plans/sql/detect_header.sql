-- uses: report_cells
WITH headers AS (
    SELECT report_id, min(row_no) AS header_row FROM report_cells
    WHERE row_no BETWEEN 0 AND 29 AND (contains(lower(cell), 'fd amount') OR contains(lower(cell), 'fd a c no'))
    GROUP BY ALL
)
SELECT report_id, header_row, sum((row_no > header_row)::INT)::BIGINT AS rows_below
FROM deposit_report_rows LEFT JOIN headers USING (report_id) GROUP BY ALL
