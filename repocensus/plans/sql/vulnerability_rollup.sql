-- uses: all_findings
SELECT repo, count(DISTINCT package) AS vulnerable_deps,
       count(DISTINCT package) FILTER (depth = 0) AS direct_vulnerable_deps,
       count(DISTINCT package) FILTER (kind = 'runtime') AS runtime_vulnerable_deps,
       list_sort(list_distinct(list(advisory_id))) AS cves
FROM (SELECT DISTINCT repo FROM repo_files) LEFT JOIN all_findings USING (repo)
GROUP BY repo
