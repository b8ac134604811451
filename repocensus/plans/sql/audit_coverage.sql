-- uses: manifest_dependency_count, affected_releases
WITH by_manifest AS (
    SELECT m.repo, m.path, m.valid, count(d.package) AS named, count(d.version) AS resolved, count(a.package) AS hit
    FROM manifest_dependency_count m
    LEFT JOIN resolve_version_ranges d USING (repo, path)
    LEFT JOIN (SELECT DISTINCT package, version FROM affected_releases) a USING (package, version)
    GROUP BY ALL
)
SELECT repo, count(*) AS manifests, count(*) FILTER (NOT valid) AS invalid_manifests, sum(named)::BIGINT AS declared,
       sum(named - resolved)::BIGINT AS unresolved, sum(hit)::BIGINT AS affected, sum(resolved - hit)::BIGINT AS clear,
       CASE WHEN affected > 0 THEN 'vulnerable' WHEN unresolved + invalid_manifests > 0 THEN 'incomplete'
            ELSE 'clear' END AS verdict
FROM by_manifest
GROUP BY repo
