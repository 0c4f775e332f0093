-- levenshtein() counts bytes, so each pair of names is first spelled in one-byte letters.
WITH people AS (
    SELECT DISTINCT
        nullif(regexp_replace(linked_fino_a_c_cif, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS cif,
        nullif(trim(regexp_replace(upper(linked_fino_a_c_customer_name), '[\s\v\x85\pZ]+', ' ', 'g')), '') AS name,
        nullif(regexp_replace(linked_fino_a_c_customer_dob, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS dob
    FROM deposits
), pairs AS (
    SELECT a.cif AS cif_a, b.cif AS cif_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) t(code)) AS narrow
    FROM people a JOIN people b ON a.dob = b.dob AND a.cif < b.cif
)
SELECT cif_a, cif_b,
       min(levenshtein(translate(name_a, letters, narrow), translate(name_b, letters, narrow)))::INT AS name_distance
FROM pairs GROUP BY cif_a, cif_b HAVING name_distance <= 2
