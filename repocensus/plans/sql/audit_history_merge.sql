-- uses: clean_records
WITH starts AS (
    SELECT *, count(*) OVER (PARTITION BY repo) AS records
    FROM clean_records
    QUALIFY (dependencies, vulnerable_deps, ids)
        IS DISTINCT FROM lag((dependencies, vulnerable_deps, ids)) OVER (PARTITION BY repo ORDER BY place)
)
SELECT repo, record_id, dependencies, vulnerable_deps, ids, audited_at AS valid_from,
       lead(audited_at) OVER in_order AS valid_to, coalesce(lead(place) OVER in_order, records + 1) - place AS audits
FROM starts
WINDOW in_order AS (PARTITION BY repo ORDER BY place)
