-- Every raw login with the time of its first login.
WITH clocked AS (
    SELECT *, nullif(regexp_replace(frst_lgin_tme_day, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS clock
    FROM logins
)
SELECT * EXCLUDE (clock),
       CASE WHEN regexp_full_match(clock, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN frst_lgin_dte_day::DATE + try_cast(clock AS TIME) END AS login_timestamp
FROM clocked
