-- The affected ranges of each advisory's current revision in the feed.
WITH revisions AS (
    SELECT * FROM advisory_updates
    QUALIFY row_number() OVER (PARTITION BY advisory_id ORDER BY modified_at DESC, update_id DESC) = 1
)
SELECT advisory_id, r.package, r.introduced, r.fixed, severity, update_id
FROM (SELECT *, unnest(affected) AS r FROM revisions WHERE withdrawn IS NOT true)
WHERE r.package IS NOT NULL
