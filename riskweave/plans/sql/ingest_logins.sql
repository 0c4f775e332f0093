SELECT DISTINCT * REPLACE (nullif(regexp_replace(usr_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS usr_id)
FROM logins
