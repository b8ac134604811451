-- uses: resolve_version_ranges
WITH listed AS (SELECT * FROM package_versions JOIN plain_versions USING (version)),
standing AS (
    SELECT own.package, own.version,
           count(*) FILTER (other.numbers > own.numbers) AS behind,
           bool_or(other.numbers[1] > own.numbers[1]) AS major,
           arg_max_null(epoch_us(other.published_at) - epoch_us(own.published_at), other.numbers) / 86400e6 AS lag_days
    FROM listed own JOIN listed other USING (package)
    GROUP BY ALL
)
SELECT repo, count(*) AS releases, count(*) FILTER (behind > 0) AS outdated, count(*) FILTER (major) AS major_behind,
       avg(behind) AS mean_releases_behind, avg(if(lag_days < 0, 0, lag_days)) AS mean_lag_days
FROM (SELECT DISTINCT repo, package, version FROM resolve_version_ranges) JOIN standing USING (package, version)
GROUP BY repo
