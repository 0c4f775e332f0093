-- uses: typed_mandates
SELECT * FROM typed_mandates
WHERE account_id IS NOT NULL AND credttm IS NOT NULL AND colltnamt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY tblid) = 1
