-- uses: latest_audits, advisory_alias_groups
SELECT l.repo, l.advisories AS reported_ids,
       count(DISTINCT g.group_id) + l.advisories - count(g.group_id) AS flaws,
       l.advisories - count(g.group_id) AS unknown_ids
FROM latest_audits l
LEFT JOIN (SELECT record_id, unnest(ids) AS id FROM clean_records) c USING (record_id)
LEFT JOIN advisory_alias_groups g ON g.advisory_id = c.id
GROUP BY l.repo, l.advisories
