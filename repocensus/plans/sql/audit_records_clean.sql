-- uses: counted_records, parse_id_list
SELECT DISTINCT record_id, repo, audited_at,
       if(stars >= 0, stars, NULL) AS stars,
       if(forks >= 0, forks, NULL) AS forks,
       if(negative[1], NULL, dependencies) AS dependencies,
       if(negative[2], NULL, dev_dependencies) AS dev_dependencies,
       if(negative[3], NULL, vulnerable_deps) AS vulnerable_deps,
       list_sort(list_distinct([id FOR id IN ids IF id <> ''])) AS ids,
       if(size_kb >= 0, size_kb, NULL) AS size_kb,
       if(lines_of_code >= 0, lines_of_code, NULL) AS lines_of_code,
       if(avg_complexity >= 0 AND isfinite(avg_complexity), avg_complexity, NULL) AS avg_complexity,
       repo IS NOT NULL AS accepted
FROM counted_records JOIN parse_id_list USING (record_id)
