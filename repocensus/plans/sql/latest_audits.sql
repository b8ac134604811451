-- uses: clean_records
SELECT repo, record_id, audited_at, stars, forks, dependencies, dev_dependencies, vulnerable_deps, advisories, size_kb,
       lines_of_code, avg_complexity
FROM clean_records
QUALIFY place = max(place) OVER (PARTITION BY repo)
