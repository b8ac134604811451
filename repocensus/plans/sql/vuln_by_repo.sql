-- uses: counted_records
SELECT record_id, repo, coalesce(dependencies, 0) AS dependencies, coalesce(vulnerable_deps, 0) AS vulnerable_deps,
       CASE WHEN dependencies > 0 THEN coalesce(vulnerable_deps, 0) / dependencies END AS vuln_ratio
FROM counted_records
