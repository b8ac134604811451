-- uses: affected_releases
SELECT DISTINCT repo, kind, package, version, advisory_id
FROM resolve_version_ranges JOIN affected_releases USING (package, version)
