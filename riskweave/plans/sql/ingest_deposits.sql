-- uses: typed_deposits
SELECT DISTINCT * FROM typed_deposits
