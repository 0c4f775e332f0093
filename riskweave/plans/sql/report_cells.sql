SELECT report_id, row_no, (generate_subscripts(cells, 1) - 1)::INT AS col_no, unnest(cells) AS cell
FROM deposit_report_rows
