-- uses: login_profile
SELECT usr_id, printf('CUST_%06d', row_number() OVER (ORDER BY usr_id) - 1) AS canonical_customer_id FROM login_profile
