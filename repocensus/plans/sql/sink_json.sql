-- uses: project_repo_descriptor
SELECT * FROM project_repo_descriptor
