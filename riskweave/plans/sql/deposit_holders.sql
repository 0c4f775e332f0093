-- uses: ingest_deposits
SELECT DISTINCT account_id,
       nullif(regexp_replace(linked_fino_a_c_cif, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS cif
FROM ingest_deposits
