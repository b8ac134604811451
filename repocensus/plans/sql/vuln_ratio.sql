-- uses: vuln_by_repo
SELECT record_id, vuln_ratio FROM vuln_by_repo
