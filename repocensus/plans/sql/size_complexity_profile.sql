-- uses: clean_records
SELECT repo, count(*) AS records, sum(avg_complexity) AS sum_avg_complexity,
       sum(lines_of_code)::BIGINT AS sum_lines_of_code, sum(size_kb)::BIGINT AS sum_size_kb,
       sum(dependencies)::BIGINT AS sum_dependencies
FROM clean_records
GROUP BY repo
