-- uses: vuln_by_repo
SELECT row_number() OVER (ORDER BY vulnerable_deps DESC, repo NULLS LAST, dependencies, record_id)::INTEGER AS rank, *
FROM vuln_by_repo
QUALIFY rank <= 50
