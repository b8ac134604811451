-- The study records with their three text counts as whole numbers, or null where they are none.
SELECT * EXCLUDE (dependencies, dev_dependencies, vulnerable_deps),
       counts[1] AS dependencies, counts[2] AS dev_dependencies, counts[3] AS vulnerable_deps
FROM (
    SELECT *, [dependencies, dev_dependencies, vulnerable_deps] AS texts,
           [TRY_CAST(t AS DOUBLE) < 0 FOR t IN texts] AS negative,
           [CASE WHEN regexp_full_match(t, '\s*[+-]?\d+\s*') THEN TRY_CAST(t AS BIGINT)
                 WHEN regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 THEN TRY_CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END
            FOR t IN texts] AS counts
    FROM audit_records
)
