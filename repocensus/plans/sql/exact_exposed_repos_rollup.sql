-- What approx_exposed_repos_rollup estimates.
-- uses: clean_records
SELECT period, count(*) AS records, count(DISTINCT repo) AS repos,
       count(DISTINCT repo) FILTER (advisories > 0) AS exposed_repos
FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM clean_records)
GROUP BY period
