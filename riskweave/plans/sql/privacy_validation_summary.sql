-- uses: privacy_clean_logins, privacy_clean_mandates, privacy_clean_deposits
WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM privacy_clean_mandates)
SELECT 'login' AS dataset, 'rows' AS metric, count(*) AS value FROM privacy_clean_logins
UNION ALL SELECT 'mandate', 'rows', count(*) FROM privacy_clean_mandates
UNION ALL SELECT 'fd', 'rows', count(*) FROM privacy_clean_deposits
UNION ALL SELECT * FROM (VALUES ('login', 'columns', 18), ('mandate', 'columns', 39), ('fd', 'columns', 32))
UNION ALL SELECT 'mandate', 'nulls:' || metric, n FROM (UNPIVOT gaps ON COLUMNS(*) INTO NAME metric VALUE n)
