-- uses: manifest_dependencies
WITH counted AS (
    SELECT package, count(DISTINCT repo) AS repos,
           count(DISTINCT repo) FILTER (kind = 'runtime') AS runtime_repos,
           count(DISTINCT repo) FILTER (kind = 'dev') AS dev_repos,
           count(DISTINCT (repo, path)) AS manifests
    FROM manifest_dependencies
    GROUP BY package
),
starred AS (
    SELECT package, coalesce(sum(stargazers_count), 0)::BIGINT AS stars
    FROM (SELECT DISTINCT package, repo FROM manifest_dependencies) LEFT JOIN repo_catalog ON repo = full_name
    GROUP BY package
)
SELECT *, rank() OVER (ORDER BY repos DESC) AS rank
FROM counted JOIN starred USING (package) LEFT JOIN native_replacements USING (package)
