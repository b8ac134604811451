-- What approx_advisory_reach estimates.
-- uses: clean_records
SELECT advisory_id, count(*) AS records, count(DISTINCT repo) AS repos
FROM (SELECT repo, unnest(ids) AS advisory_id FROM clean_records)
GROUP BY advisory_id
