-- uses: revised_ranges
SELECT * FROM revised_ranges
UNION
SELECT advisory_id, package, introduced, fixed, severity, NULL
FROM advisories ANTI JOIN advisory_updates USING (advisory_id)
