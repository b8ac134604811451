SELECT DISTINCT repo, path, size_bytes
FROM repo_files LEFT JOIN repo_scopes USING (repo)
WHERE coalesce(rtrim(path_usado, '/'), '') = '' OR starts_with(path, rtrim(path_usado, '/') || '/')
