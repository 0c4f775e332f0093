-- uses: screened_amounts
SELECT dataset, column_name, raw_value, count(*) AS occurrences FROM screened_amounts WHERE is_junk GROUP BY ALL
