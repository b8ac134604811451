-- uses: match_advisories
WITH safe AS (
    SELECT * FROM package_versions JOIN plain_versions USING (version) ANTI JOIN affected_releases USING (package, version)
),
steps AS (
    SELECT m.repo, m.package, m.version, count(DISTINCT m.advisory_id) AS advisories,
           arg_min(s.version, s.numbers) AS safe_version, v.numbers AS present, min(s.numbers) AS target
    FROM match_advisories m
    JOIN plain_versions v USING (version)
    LEFT JOIN safe s ON s.package = m.package AND s.numbers > v.numbers
    GROUP BY ALL
)
SELECT * EXCLUDE (present, target),
       CASE WHEN target IS NULL THEN 'none' WHEN target[1] <> present[1] THEN 'major'
            WHEN target[2] <> present[2] THEN 'minor' ELSE 'patch' END AS upgrade
FROM steps
