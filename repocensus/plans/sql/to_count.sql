-- uses: counted_records
SELECT record_id, coalesce(dependencies, 0) AS dependencies, coalesce(dev_dependencies, 0) AS dev_dependencies,
       coalesce(vulnerable_deps, 0) AS vulnerable_deps
FROM counted_records
