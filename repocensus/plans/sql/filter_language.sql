SELECT * FROM repo_catalog WHERE lower(language) = 'javascript'
