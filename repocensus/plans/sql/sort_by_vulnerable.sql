-- uses: vuln_by_repo
SELECT * FROM vuln_by_repo ORDER BY vulnerable_deps DESC, repo NULLS LAST, dependencies, record_id
