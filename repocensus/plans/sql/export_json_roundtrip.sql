SELECT * REPLACE (if(isfinite(avg_complexity), avg_complexity, NULL) AS avg_complexity) FROM audit_records
