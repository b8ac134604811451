-- uses: parse_id_list
SELECT * FROM parse_id_list WHERE record_id IN (SELECT record_id FROM audit_records WHERE cves_array IS NOT NULL)
