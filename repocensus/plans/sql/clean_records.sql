-- The accepted records, numbered within their repository.
-- uses: audit_records_clean
SELECT *, len(ids) AS advisories, make_timestamp(epoch_us(audited_at))::DATE AS day,
       row_number() OVER (PARTITION BY repo ORDER BY audited_at, record_id) AS place
FROM audit_records_clean
WHERE accepted
