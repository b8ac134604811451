-- uses: manifest_dependency_count
SELECT repo, sum(dev_dependencies)::BIGINT AS dev_dependencies FROM manifest_dependency_count GROUP BY repo
