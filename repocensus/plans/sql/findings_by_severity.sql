-- uses: all_findings, advisory_severities
WITH rated AS (
    SELECT repo, advisory_id, severity AS s, kind AS k, if(depth = 0, 'direct', 'transitive') AS r
    FROM all_findings JOIN advisory_severities USING (advisory_id)
)
SELECT coalesce(s, 'all') AS severity, coalesce(k, 'all') AS kind, coalesce(r, 'all') AS reach,
       count(*) AS findings, count(DISTINCT repo) AS repos, count(DISTINCT advisory_id) AS advisories
FROM rated
GROUP BY CUBE (s, k, r)
HAVING count(*) > 0
