-- uses: project_repo_descriptor
SELECT name, download_url FROM project_repo_descriptor
