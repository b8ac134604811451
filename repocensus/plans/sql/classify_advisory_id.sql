-- uses: audit_records_clean
SELECT advisory_id,
       CASE WHEN regexp_full_match(advisory_id, '[Cc][Vv][Ee]-\d{4}-\d{4,}') THEN 'CVE'
            WHEN regexp_full_match(advisory_id, '[Gg][Hh][Ss][Aa](-[A-Za-z\d]{4}){3}') THEN 'GHSA'
            ELSE 'other' END AS scheme,
       if(scheme = 'CVE', advisory_id[5:8], NULL)::INTEGER AS year,
       count(DISTINCT record_id) AS records, count(DISTINCT repo) AS repos
FROM (SELECT record_id, repo, unnest(ids) AS advisory_id FROM audit_records_clean)
GROUP BY advisory_id
