SELECT DISTINCT nullif(regexp_replace(usr_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS usr_id,
                nullif(regexp_replace(account_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS account_id
FROM account_links
