-- uses: release_closure, affected_releases
WITH causes AS (
    SELECT d.repo, d.package, a.advisory_id, min(c.depth) AS depth,
           count(*) OVER (PARTITION BY d.repo, a.advisory_id) AS packages
    FROM resolve_version_ranges d
    JOIN release_closure c ON c.package = d.package AND c.version = d.version
    JOIN affected_releases a ON a.package = c.to_package AND a.version = c.to_version
    GROUP BY d.repo, d.package, a.advisory_id
)
SELECT repo, package, count(*) AS advisories, count(*) FILTER (packages = 1) AS exclusive_advisories,
       min(depth) AS least_depth
FROM causes
GROUP BY ALL
