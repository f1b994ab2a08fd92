WITH active AS (
    SELECT * FROM contacts WHERE is_active
    QUALIFY row_number() OVER (
        PARTITION BY provider, kind, contact_id ORDER BY mls_update_date DESC NULLS LAST
    ) = 1
), stored AS (
    SELECT
        f.provider, f.listing_id,
        if(p.contacts_inline,
            [agentfullname, coalesce(agentemail, ''), coalesce(agentpreferredphone, ''),
                agentstatelicense, coalesce(officename, '')],
            [a.full_name, coalesce(a.email, ''), coalesce(a.phone, ''), a.license_number,
                coalesce(o.full_name, '')]
        ) AS wanted
    FROM latest_facts f
    LEFT JOIN providers p USING (provider)
    LEFT JOIN active a ON a.provider = f.provider AND a.kind = 'agent'
        AND a.contact_id = f.agentkeynumeric
    LEFT JOIN active o ON o.provider = f.provider AND o.kind = 'office'
        AND o.contact_id = f.officekeynumeric
    WHERE f.publishable AND (p.contacts_inline OR a.is_active AND o.is_active)
), pairs AS (
    SELECT provider, listing_id, wanted, shown
    FROM stored
    FULL JOIN (
        SELECT
            provider, listing_id,
            [agent.agent_name, agent.agent_email, agent.agent_phone, agent.agent_license,
                agent.office_name] AS shown
        FROM newest_indexed WHERE agent IS NOT NULL
    ) USING (provider, listing_id)
), fields AS (
    SELECT
        provider, listing_id,
        unnest(['agent_name', 'agent_email', 'agent_phone', 'agent_license', 'office_name']) AS field,
        unnest(wanted) AS expected, unnest(shown) AS actual
    FROM pairs
    WHERE wanted IS NOT NULL AND shown IS NOT NULL
)
SELECT * FROM fields WHERE expected IS DISTINCT FROM actual
UNION ALL
SELECT provider, listing_id, if(shown IS NULL, 'missing', 'surplus'), NULL, NULL
FROM pairs
WHERE wanted IS NULL OR shown IS NULL
