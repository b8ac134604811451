-- uses: release_closure
SELECT d.repo, d.kind, c.to_package AS package, c.to_version AS version, min(c.depth) AS depth
FROM resolve_version_ranges d JOIN release_closure c ON c.package = d.package AND c.version = d.version
GROUP BY ALL
