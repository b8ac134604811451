-- uses: release_closure, affected_releases
SELECT d.repo, list_sort(list_distinct(list(n.package))) AS replaced,
       count(DISTINCT (c.to_package, c.to_version)) AS releases_before,
       count(DISTINCT (c.to_package, c.to_version)) FILTER (n.package IS NULL) AS releases_after,
       count(DISTINCT a.advisory_id) AS advisories_before,
       count(DISTINCT a.advisory_id) FILTER (n.package IS NULL) AS advisories_after
FROM resolve_version_ranges d
JOIN release_closure c ON c.package = d.package AND c.version = d.version
LEFT JOIN native_replacements n ON n.package = d.package
LEFT JOIN affected_releases a ON a.package = c.to_package AND a.version = c.to_version
GROUP BY d.repo
HAVING count(n.package) > 0
