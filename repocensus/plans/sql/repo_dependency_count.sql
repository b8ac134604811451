-- uses: manifest_dependency_count
SELECT repo, sum(dependencies)::BIGINT AS dependencies FROM manifest_dependency_count GROUP BY repo
