-- What approx_install_footprint estimates.
-- uses: release_closure
SELECT package, version, coalesce(any_value(direct), 0) AS direct_releases, count(*) AS footprint
FROM package_versions
JOIN release_closure USING (package, version)
LEFT JOIN (
    SELECT package, version, count(dep_version) AS direct FROM (SELECT DISTINCT * FROM package_edges) GROUP BY ALL
) USING (package, version)
GROUP BY package, version
