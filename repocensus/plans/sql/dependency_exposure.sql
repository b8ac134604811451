-- uses: latest_audits
SELECT dependencies, count(*) AS repos, count(*) FILTER (advisories > 0) AS exposed_repos, avg(advisories) AS avg_cves
FROM latest_audits
WHERE dependencies IS NOT NULL
GROUP BY dependencies
