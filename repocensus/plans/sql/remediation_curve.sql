-- uses: exposure_episodes, latest_audits, advisory_severities, advisory_alias_groups
WITH rated AS (
    SELECT advisory_id, coalesce(nullif(severity, 'unknown'),
                                 names[max(list_position(names, severity)) OVER (PARTITION BY group_id)]) AS severity
    FROM (SELECT *, ['low', 'moderate', 'high', 'critical'] AS names FROM advisory_alias_groups)
    LEFT JOIN advisory_severities USING (advisory_id)
),
lives AS (
    SELECT coalesce(severity, 'unknown') AS severity, closed_at IS NOT NULL AS closed,
           (epoch_us(coalesce(closed_at, audited_at)) - epoch_us(opened_at)) // 604800000000 + 1 AS week
    FROM exposure_episodes JOIN latest_audits USING (repo) LEFT JOIN rated USING (advisory_id)
),
weeks AS (
    SELECT w.severity, w.week, count(*) AS at_risk, count(*) FILTER (l.closed AND l.week = w.week) AS closed
    FROM (SELECT DISTINCT severity, week FROM lives) w JOIN lives l ON l.severity = w.severity AND l.week >= w.week
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY severity ORDER BY week) AS still_open
FROM weeks
