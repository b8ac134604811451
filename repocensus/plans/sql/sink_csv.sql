-- uses: project_repo_descriptor
SELECT * REPLACE (nullif(name, '') AS name, nullif(url, '') AS url, nullif(updated_at, '') AS updated_at)
FROM project_repo_descriptor
