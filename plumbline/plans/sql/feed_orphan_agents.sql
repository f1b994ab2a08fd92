SELECT r.provider, agent_key, count(DISTINCT listing_id) AS listings, count(c.contact_id) > 0 AS known
FROM recent_records r
LEFT JOIN contacts c ON c.provider = r.provider AND c.contact_id = r.agent_key AND c.kind = 'agent'
WHERE agent_key IS NOT NULL
GROUP BY r.provider, agent_key
HAVING bool_or(c.is_active) IS NOT TRUE
