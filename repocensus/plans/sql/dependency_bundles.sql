-- uses: manifest_dependencies
WITH runtime AS (SELECT repo, path, package FROM manifest_dependencies WHERE kind = 'runtime'),
items AS (
    SELECT *, (SELECT count(DISTINCT (repo, path)) FROM runtime) AS n, count(*) OVER (PARTITION BY package) AS holding
    FROM runtime
),
subsets AS (
    SELECT [a.package, b.package] AS packages, n, a.holding / n * b.holding / n AS expected
    FROM items a JOIN items b USING (repo, path, n)
    WHERE a.package < b.package
    UNION ALL
    SELECT [a.package, b.package, c.package], n, a.holding / n * b.holding / n * c.holding / n
    FROM items a JOIN items b USING (repo, path, n) JOIN items c USING (repo, path, n)
    WHERE a.package < b.package AND b.package < c.package
)
SELECT packages, count(*) AS baskets, count(*) / n AS support, count(*) / n / expected AS lift
FROM subsets
GROUP BY packages, n, expected
HAVING count(*) >= 3 AND count(*) * 200 >= n
