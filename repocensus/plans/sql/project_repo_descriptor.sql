SELECT full_name AS name, html_url AS url, stargazers_count AS stars, forks_count AS forks, size AS size_kb, updated_at,
       'https://codeload.github.com/' || full_name || '/zip/refs/heads/' || coalesce(default_branch, 'main')
           AS download_url
FROM repo_catalog
