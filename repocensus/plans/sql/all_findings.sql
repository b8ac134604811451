-- Every installed release of every repository, once per advisory that affects it.
-- uses: transitive_dependencies, affected_releases
SELECT * FROM transitive_dependencies JOIN affected_releases USING (package, version)
