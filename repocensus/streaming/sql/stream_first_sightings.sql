-- uses: clean_records
SELECT repo, advisory_id, min(audited_at) AS first_seen_at, max(audited_at) AS last_seen_at, count(*) AS audits
FROM (SELECT repo, audited_at, unnest(ids) AS advisory_id FROM clean_records)
GROUP BY ALL
