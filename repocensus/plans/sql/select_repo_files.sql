-- uses: top_repos_by_stars
SELECT DISTINCT repo, path, size_bytes
FROM repo_files
WHERE repo IN (SELECT name FROM top_repos_by_stars WHERE language = 'javascript')
