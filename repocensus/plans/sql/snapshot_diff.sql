-- uses: clean_records
WITH sides AS (
    SELECT *, day < DATE '2024-01-01' AS is_before FROM clean_records
    QUALIFY place = max(place) OVER (PARTITION BY repo, is_before)
)
SELECT repo,
       CASE WHEN a.place IS NULL THEN 'before_only' WHEN b.place IS NULL THEN 'after_only' ELSE 'both' END AS status,
       a.dependencies - b.dependencies AS dependencies_delta,
       a.vulnerable_deps - b.vulnerable_deps AS vulnerable_deps_delta,
       a.lines_of_code - b.lines_of_code AS lines_of_code_delta,
       a.size_kb - b.size_kb AS size_kb_delta,
       a.avg_complexity - b.avg_complexity AS avg_complexity_delta,
       if(status = 'both', [id FOR id IN a.ids IF id NOT IN b.ids], NULL) AS ids_added,
       if(status = 'both', [id FOR id IN b.ids IF id NOT IN a.ids], NULL) AS ids_removed
FROM (FROM sides WHERE is_before) b FULL JOIN (FROM sides WHERE NOT is_before) a USING (repo)
