SELECT repo, count(*) AS files, count(*) - count(content) AS unreadable_files,
       coalesce(sum(len(regexp_extract_all(content, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'))), 0)::BIGINT AS physical_lines
FROM (SELECT DISTINCT * FROM repo_files WHERE suffix(path, '.js'))
GROUP BY repo
