-- uses: clean_records
WITH openings AS (
    SELECT repo, record_id, audited_at, place, records, unnest([id FOR id IN ids IF id NOT IN earlier]) AS advisory_id
    FROM (
        SELECT *, lag(ids, 1, []) OVER (PARTITION BY repo ORDER BY place) AS earlier,
               count(*) OVER (PARTITION BY repo) AS records
        FROM clean_records
    )
)
SELECT o.repo, o.advisory_id, o.record_id AS first_record_id, o.audited_at AS opened_at,
       coalesce(min(c.place), o.records + 1) - o.place AS audits, min(c.audited_at) AS closed_at,
       (epoch_us(min(c.audited_at)) - epoch_us(o.audited_at)) / 86400e6 AS days_open
FROM openings o
LEFT JOIN clean_records c ON c.repo = o.repo AND c.place > o.place AND NOT list_contains(c.ids, o.advisory_id)
GROUP BY o.repo, o.advisory_id, o.record_id, o.audited_at, o.records, o.place
