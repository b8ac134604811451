-- uses: parse_id_list
SELECT record_id, repo, path_usado, unnest(if(len(ids) = 0, [NULL], ids)) AS cve
FROM audit_records JOIN parse_id_list USING (record_id)
