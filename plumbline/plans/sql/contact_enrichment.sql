WITH found AS (
    SELECT
        *,
        coalesce(nullif(phone, ''), nullif(phone2, ''), nullif(phone3, '')) AS any_phone,
        coalesce(nullif(email, ''), nullif(email2, ''), nullif(email3, ''), '') AS any_email
    FROM mirror_contacts
)
SELECT
    provider, listing_id, a.full_name AS agent_full_name, a.email AS agent_email,
    a.any_phone AS agent_phone, a.license_number AS agent_license, o.full_name AS office_full_name,
    o.any_email AS office_email, if(o.kind IS NULL, NULL, coalesce(o.any_phone, '')) AS office_phone
FROM latest_mirror
LEFT JOIN (SELECT * FROM found WHERE kind = 'agent') a USING (provider, listing_id)
LEFT JOIN (SELECT * FROM found WHERE kind = 'office') o USING (provider, listing_id)
