-- uses: clean_records
WITH records AS (SELECT *, date_trunc('month', day)::DATE AS audited_in FROM clean_records),
months AS (SELECT unnest(generate_series(min(audited_in), max(audited_in), INTERVAL 1 MONTH))::DATE AS month FROM records),
states AS (
    SELECT * FROM months JOIN records ON audited_in <= month
    QUALIFY place = max(place) OVER (PARTITION BY month, repo)
)
SELECT month, count(*) AS repos, count(*) FILTER (audited_in = month) AS audited_repos,
       count(*) FILTER (advisories > 0) AS exposed_repos, sum(advisories)::BIGINT AS open_advisories,
       avg(dependencies) AS avg_dependencies
FROM states
GROUP BY month
