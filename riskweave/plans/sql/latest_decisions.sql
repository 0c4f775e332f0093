SELECT transactionid, count(DISTINCT decision_id) OVER payment AS decisions,
       min(decided_at) OVER payment AS first_decided_at, decided_at, analyst_decision, customer_confirmation,
       lower(nullif(regexp_replace(final_label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS final_label
FROM analyst_decisions
WINDOW payment AS (PARTITION BY transactionid)
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY decided_at DESC NULLS LAST, decision_id DESC) = 1
