-- uses: latest_audits
WITH pairs(x, y) AS (
    VALUES ('dependencies', 'vulnerable_deps'), ('dependencies', 'advisories'), ('dependencies', 'stars'),
           ('dependencies', 'avg_complexity'), ('dependencies', 'lines_of_code'),
           ('dev_dependencies', 'vulnerable_deps'), ('dev_dependencies', 'stars'), ('stars', 'vulnerable_deps')
),
figures AS (
    FROM (SELECT repo, COLUMNS(* EXCLUDE (repo, record_id, audited_at))::DOUBLE FROM latest_audits)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (repo))))
),
points AS (
    SELECT x, y, a.value AS a, b.value AS b,
           rank() OVER (PARTITION BY x, y ORDER BY a.value) + count(*) OVER (PARTITION BY x, y, a.value) / 2 AS a_rank,
           rank() OVER (PARTITION BY x, y ORDER BY b.value) + count(*) OVER (PARTITION BY x, y, b.value) / 2 AS b_rank
    FROM pairs JOIN figures a ON a.name = x JOIN figures b ON b.name = y AND b.repo = a.repo
)
SELECT x, y, count(a) AS n, nullif(corr(a, b), 'NaN') AS pearson, nullif(corr(a_rank, b_rank), 'NaN') AS spearman
FROM pairs LEFT JOIN points USING (x, y)
GROUP BY x, y
