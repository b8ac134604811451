-- The two dependency sections of every manifest. DuckDB's JSON allows trailing commas, NaN and Infinity.
WITH checked AS (
    SELECT DISTINCT repo, path,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^[ \t\r\n]*\{')
                 AND NOT regexp_matches(regexp_replace(content, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN content END AS document
    FROM repo_files
    WHERE string_split(path, '/')[-1] = 'package.json'
)
SELECT repo, path, document IS NOT NULL AS valid, kind,
       list_reverse(json_extract(document, '$.*'))[list_position(list_reverse(json_keys(document)), name)] AS section
FROM (SELECT *, unnest(['runtime', 'dev']) AS kind, unnest(['dependencies', 'devDependencies']) AS name FROM checked)
