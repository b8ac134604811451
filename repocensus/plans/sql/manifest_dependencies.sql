-- uses: manifest_sections
WITH members AS (
    SELECT repo, path, kind, unnest(json_keys(section)) AS package, unnest(json_extract(section, '$.*')) AS value,
           generate_subscripts(json_keys(section), 1) AS place
    FROM manifest_sections
    WHERE json_type(section) = 'OBJECT'
)
SELECT repo, path, kind, package, CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS spec
FROM members
QUALIFY place = max(place) OVER (PARTITION BY repo, path, kind, package)
