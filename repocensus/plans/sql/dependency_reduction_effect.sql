-- uses: clean_records
SELECT ['reduced', 'same', 'grown'][sign(b.dependencies - a.dependencies) + 2] AS direction,
       count(*) AS pairs, count(DISTINCT a.repo) AS repos,
       count(*) FILTER (b.advisories < a.advisories) AS fewer_advisories,
       avg(b.advisories - a.advisories) AS mean_advisories_delta,
       avg(b.lines_of_code - a.lines_of_code) AS mean_lines_delta,
       avg(b.avg_complexity - a.avg_complexity) AS mean_complexity_delta
FROM clean_records a JOIN clean_records b ON b.repo = a.repo AND b.place = a.place + 1
WHERE a.dependencies IS NOT NULL AND b.dependencies IS NOT NULL
GROUP BY direction
