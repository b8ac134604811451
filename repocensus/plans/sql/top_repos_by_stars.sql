-- uses: project_repo_descriptor
SELECT lower(c.language) AS language,
       row_number() OVER (PARTITION BY lower(c.language) ORDER BY d.stars DESC, d.name)::INTEGER AS rank,
       d.*
FROM repo_catalog c JOIN project_repo_descriptor d ON d.name = c.full_name
WHERE c.language IS NOT NULL
QUALIFY rank <= 5
