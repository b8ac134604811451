-- uses: manifest_sections
WITH counted AS (
    SELECT *, CASE json_type(section) WHEN 'OBJECT' THEN len(list_distinct(json_keys(section)))
                                      WHEN 'ARRAY' THEN json_array_length(section) ELSE 0 END::BIGINT AS members
    FROM manifest_sections
)
SELECT repo, path, valid,
       max(members) FILTER (kind = 'runtime') AS dependencies,
       max(members) FILTER (kind = 'dev') AS dev_dependencies
FROM counted
GROUP BY ALL
