-- uses: ingest_mandates, ingest_logins, deposit_holders, clean_links
WITH mentions(kind, identifier, origin) AS (
    SELECT 'account', account_id, 'mandates' FROM ingest_mandates
    UNION SELECT 'user', usr_id, 'mandates' FROM ingest_mandates
    UNION SELECT 'user', usr_id, 'logins' FROM ingest_logins
    UNION SELECT 'account', account_id, 'deposits' FROM deposit_holders
    UNION SELECT 'cif', cif, 'deposits' FROM deposit_holders
    UNION SELECT 'account', account_id, 'links' FROM clean_links
    UNION SELECT 'user', usr_id, 'links' FROM clean_links
)
SELECT kind, identifier, bool_or(origin = 'mandates') AS in_mandates, bool_or(origin = 'logins') AS in_logins,
       bool_or(origin = 'deposits') AS in_deposits, bool_or(origin = 'links') AS in_links
FROM mentions WHERE identifier IS NOT NULL GROUP BY ALL
