-- Every release that is mentioned anywhere, once per advisory that affects it.
-- uses: resolve_version_ranges
SELECT DISTINCT r.package, r.version, a.advisory_id
FROM (
    SELECT package, version FROM package_versions
    UNION SELECT package, version FROM package_edges
    UNION SELECT dep_package, dep_version FROM package_edges
    UNION SELECT package, version FROM resolve_version_ranges
) r
JOIN plain_versions v ON v.version = r.version
JOIN advisories a ON a.package = r.package
LEFT JOIN plain_versions low ON low.version = a.introduced
LEFT JOIN plain_versions high ON high.version = a.fixed
WHERE coalesce(v.numbers >= low.numbers, true) AND coalesce(v.numbers < high.numbers, true)
