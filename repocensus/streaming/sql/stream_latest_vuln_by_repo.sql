-- uses: latest_audits, vuln_by_repo
SELECT DISTINCT l.repo, record_id, l.audited_at, v.dependencies, v.vulnerable_deps, v.vuln_ratio
FROM latest_audits l JOIN vuln_by_repo v USING (record_id)
