-- uses: latest_audits
WITH banded AS (
    SELECT advisories, dependencies, (epoch_us(audited_at) - epoch_us(created_at)) / 86400e6 / 365 AS years,
           CASE WHEN stars < 100 THEN '0-99' WHEN stars < 1000 THEN '100-999' WHEN stars < 10000 THEN '1000-9999'
                WHEN stars >= 10000 THEN '10000+' ELSE 'unknown' END AS by_stars,
           CASE WHEN years IS NULL OR years < 0 THEN 'unknown' WHEN years < 3 THEN '0-2' WHEN years < 6 THEN '3-5'
                ELSE '6+' END AS by_age
    FROM latest_audits LEFT JOIN repo_catalog ON full_name = repo
)
SELECT coalesce(by_stars, 'all') AS star_band, coalesce(by_age, 'all') AS age_band, count(*) AS repos,
       count(*) FILTER (advisories > 0) AS exposed_repos, avg(advisories) AS avg_cves,
       avg(dependencies) AS avg_dependencies
FROM banded
GROUP BY CUBE (by_stars, by_age)
HAVING count(*) > 0
