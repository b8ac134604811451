-- uses: clean_records
SELECT day, count(*) AS audits, count(*) FILTER (advisories > 0) AS exposed_audits,
       sum(advisories)::BIGINT AS advisories, max(vulnerable_deps) AS max_vulnerable_deps
FROM clean_records
GROUP BY day
