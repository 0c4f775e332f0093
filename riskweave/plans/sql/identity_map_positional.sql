-- uses: canonical_customer_id, login_ordinal, deposit_holders
SELECT canonical_customer_id, coalesce(usr_id, 'UNKNOWN') AS usr_id, account_id,
       coalesce(cif, 'UNKNOWN') AS linked_fino_a_c_cif, 'HIGH' AS confidence
FROM canonical_customer_id
LEFT JOIN login_ordinal USING (canonical_customer_id)
LEFT JOIN (SELECT * FROM deposit_holders WHERE cif IS NOT NULL) USING (account_id)
