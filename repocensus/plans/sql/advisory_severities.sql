SELECT advisory_id, coalesce(names[max(list_position(names, lower(severity)))], 'unknown') AS severity
FROM (SELECT *, ['low', 'moderate', 'high', 'critical'] AS names FROM advisories)
GROUP BY advisory_id, names
