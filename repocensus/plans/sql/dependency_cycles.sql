-- uses: release_closure
WITH mutual AS (
    SELECT a.package, a.version, min([a.to_package, a.to_version]) AS smallest, count(*) AS group_size
    FROM release_closure a
    JOIN release_closure b
      ON b.package = a.to_package AND b.version = a.to_version AND b.to_package = a.package AND b.to_version = a.version
    GROUP BY ALL
)
SELECT package, version, smallest[1] AS group_package, smallest[2] AS group_version, group_size
FROM mutual
WHERE group_size > 1
   OR [package, version] IN (
          SELECT [package, version] FROM package_edges WHERE package = dep_package AND version = dep_version)
