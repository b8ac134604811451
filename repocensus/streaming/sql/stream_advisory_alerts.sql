-- uses: revised_ranges, resolve_version_ranges
SELECT DISTINCT a.advisory_id, d.repo, d.package, d.version, a.update_id, a.severity
FROM resolve_version_ranges d
JOIN plain_versions v ON v.version = d.version
JOIN revised_ranges a ON a.package = d.package
LEFT JOIN plain_versions low ON low.version = a.introduced
LEFT JOIN plain_versions high ON high.version = a.fixed
WHERE coalesce(v.numbers >= low.numbers, true) AND coalesce(v.numbers < high.numbers, true)
