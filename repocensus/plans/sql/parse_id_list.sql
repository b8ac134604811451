-- Covers lists of strings, numbers and constants; lists nested in lists are beyond a regular expression.
WITH prepared AS (
    SELECT DISTINCT record_id, cves_array,
           '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$' AS padding,
           '"(?:[^"\\\x00-\x1f]|\\.)*"|''(?:[^''\\\x00-\x1f]|\\.)*''|null|None|true|false'
               || '|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?' AS element,
           regexp_replace(coalesce(cves, ''), padding, '', 'g') AS text
    FROM audit_records
),
pieces AS (
    SELECT record_id, padding,
           cves_array IS NULL
               AND regexp_full_match(text, format('\[\s*(?:(?:{0})\s*,\s*)*(?:(?:{0})\s*)?\]', element)) AS is_list,
           CASE WHEN cves_array IS NOT NULL THEN cves_array
                WHEN lower(text) = 'nan' THEN []
                WHEN is_list THEN [
                    CASE WHEN e[1] = '"' THEN e ->> '$'
                         WHEN e[1] = '''' THEN ('"' || replace(replace(e[2:-2], '"', '\"'), '\''', '''') || '"') ->> '$'
                         WHEN e NOT IN ('null', 'None') THEN e END
                    FOR e IN regexp_extract_all(text, element)]
                ELSE string_split(trim(text, '[] '), ',') END AS raw
    FROM prepared
)
SELECT record_id,
       [if(is_list, id, trim(id, '''"')) FOR id IN [regexp_replace(e, padding, '', 'g') FOR e IN raw] IF id <> ''] AS ids
FROM pieces
