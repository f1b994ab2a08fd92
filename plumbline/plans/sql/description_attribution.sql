SELECT
    provider, listing_id,
    if(concat(m.listing_agent_id, m.agent_name) = '', m.description, concat(
        m.description, chr(10), chr(10), 'Listing provided courtesy of ',
        if(a.kind IS NULL, m.agent_name, a.full_name), ', ',
        if(o.kind IS NULL, m.office_name, o.full_name), chr(10), chr(10),
        'Property Information ©', year(m.list_date), ' ', p.label, ', Inc. All Rights reserved'
    )) AS full_description
FROM latest_mirror m
LEFT JOIN (SELECT * FROM mirror_contacts WHERE kind = 'agent') a USING (provider, listing_id)
LEFT JOIN (SELECT * FROM mirror_contacts WHERE kind = 'office') o USING (provider, listing_id)
LEFT JOIN providers p USING (provider)
