-- The agent and the office that each mirror listing leads to.
SELECT m.listing_id, c.*
FROM (
    SELECT provider, listing_id, 'agent' AS kind, listing_agent_id AS id, agent_name AS name
    FROM latest_mirror
    UNION ALL
    SELECT provider, listing_id, 'office', listing_office_id, office_name FROM latest_mirror
) m
JOIN contacts c ON c.provider = m.provider AND c.kind = m.kind
    AND if(m.id <> '', c.contact_id = m.id, m.name <> '' AND c.full_name = m.name)
QUALIFY row_number() OVER (
    PARTITION BY m.provider, m.listing_id, m.kind
    ORDER BY c.mls_update_date NULLS LAST, c.contact_id
) = 1
