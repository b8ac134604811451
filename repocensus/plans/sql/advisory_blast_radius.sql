-- uses: all_findings
SELECT advisory_id, count(repo) AS repos, count(*) FILTER (depth = 0) AS direct_repos,
       coalesce(sum(stargazers_count), 0)::BIGINT AS stars, avg(depth) AS mean_depth
FROM (SELECT DISTINCT advisory_id FROM advisories)
LEFT JOIN (SELECT advisory_id, repo, min(depth) AS depth FROM all_findings GROUP BY ALL) USING (advisory_id)
LEFT JOIN repo_catalog ON full_name = repo
GROUP BY advisory_id
