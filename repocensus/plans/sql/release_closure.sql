-- Every release with each release that it installs, itself included, and the fewest edges between them.
-- uses: resolve_version_ranges
WITH RECURSIVE reached(package, version, to_package, to_version, depth)
USING KEY (package, version, to_package, to_version) AS (
    SELECT package, version, package, version, 0
    FROM (
        SELECT package, version FROM package_versions
        UNION SELECT package, version FROM package_edges
        UNION SELECT dep_package, dep_version FROM package_edges
        UNION SELECT package, version FROM resolve_version_ranges
    )
    WHERE version IS NOT NULL
    UNION ALL
    SELECT DISTINCT r.package, r.version, e.dep_package, e.dep_version, r.depth + 1
    FROM reached r
    JOIN package_edges e ON e.package = r.to_package AND e.version = r.to_version AND e.dep_version IS NOT NULL
    ANTI JOIN recurring.reached seen
        ON seen.package = r.package AND seen.version = r.version
       AND seen.to_package = e.dep_package AND seen.to_version = e.dep_version
)
SELECT * FROM reached
