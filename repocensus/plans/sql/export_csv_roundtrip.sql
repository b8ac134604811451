SELECT * REPLACE (
    nullif(repo, '') AS repo, nullif(dependencies, '') AS dependencies, nullif(dev_dependencies, '') AS dev_dependencies,
    nullif(vulnerable_deps, '') AS vulnerable_deps, nullif(cves, '') AS cves, nullif(path_usado, '') AS path_usado,
    if(isnan(avg_complexity), NULL, avg_complexity) AS avg_complexity)
FROM audit_records
