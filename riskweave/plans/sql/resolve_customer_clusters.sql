-- uses: identifier_coverage, clean_links, deposit_holders
WITH RECURSIVE links(a, b) AS (
    SELECT 'account:' || account_id, 'user:' || usr_id FROM clean_links
    UNION SELECT 'account:' || account_id, 'cif:' || cif FROM deposit_holders
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(origin, node) AS (
    SELECT kind || ':' || identifier, kind || ':' || identifier FROM identifier_coverage
    UNION SELECT origin, b FROM reached JOIN edges ON a = node WHERE b > origin
),
labelled AS (SELECT node, min(origin) AS cluster_id FROM reached GROUP BY node)
SELECT kind, identifier, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(*) FILTER (kind = 'account') OVER (PARTITION BY cluster_id) AS cluster_accounts
FROM identifier_coverage JOIN labelled ON node = kind || ':' || identifier
