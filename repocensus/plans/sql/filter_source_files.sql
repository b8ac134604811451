SELECT DISTINCT repo, path, size_bytes,
       suffix(path, '.js') AS for_lines,
       regexp_matches(path, '\.[jt]sx?$') AND size_bytes <= 1000000 AS for_complexity
FROM repo_files
WHERE for_lines OR for_complexity
