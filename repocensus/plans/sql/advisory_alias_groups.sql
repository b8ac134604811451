WITH RECURSIVE named AS (SELECT * FROM (SELECT advisory_id AS a, unnest(aliases) AS b FROM advisories) WHERE b <> ''),
links AS (SELECT a, b FROM named UNION SELECT b, a FROM named UNION SELECT advisory_id, advisory_id FROM advisories),
reached AS (
    SELECT a, a AS b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS advisory_id, min(b) AS group_id, count(*) AS group_size,
       a IN (SELECT advisories.advisory_id FROM advisories) AS has_entry
FROM reached
GROUP BY a
