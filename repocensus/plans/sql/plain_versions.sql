-- Every plain version that is mentioned anywhere, with its three numbers.
-- uses: manifest_dependencies
SELECT version, string_split(version, '.')::INTEGER[] AS numbers
FROM (
    SELECT version FROM package_versions
    UNION SELECT unnest([version, dep_version]) FROM package_edges
    UNION SELECT unnest([introduced, fixed]) FROM advisories
    UNION SELECT unnest([r.introduced, r.fixed]) FROM (SELECT unnest(affected) AS r FROM advisory_updates)
    UNION SELECT unnest([spec, spec[2:]]) FROM manifest_dependencies
)
WHERE regexp_full_match(version, '((0|[1-9][0-9]{0,8})\.){2}(0|[1-9][0-9]{0,8})')
