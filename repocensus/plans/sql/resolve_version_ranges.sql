-- uses: manifest_dependencies, plain_versions
WITH highest AS (
    SELECT d.package, d.spec, arg_max(c.version, c.numbers) AS version
    FROM (SELECT DISTINCT package, spec FROM manifest_dependencies) d
    JOIN (SELECT * FROM package_versions JOIN plain_versions USING (version)) c USING (package)
    LEFT JOIN plain_versions v ON v.version = d.spec[2:]
    WHERE d.spec IN ('*', 'latest', '')
       OR c.numbers >= v.numbers AND CASE
              WHEN d.spec[1] = '~' THEN c.numbers[1:2] = v.numbers[1:2]
              WHEN d.spec[1] <> '^' THEN false
              WHEN v.numbers[1] > 0 THEN c.numbers[1] = v.numbers[1]
              WHEN v.numbers[2] > 0 THEN c.numbers[1:2] = v.numbers[1:2]
              ELSE c.numbers = v.numbers END
    GROUP BY ALL
)
SELECT d.*, coalesce(pinned.version, highest.version) AS version
FROM manifest_dependencies d
LEFT JOIN highest USING (package, spec)
LEFT JOIN plain_versions pinned ON pinned.version = d.spec
