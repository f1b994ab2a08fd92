WITH stored AS (
    SELECT provider, nullif(COLUMNS(['full_name', 'email', 'phone', 'license_number', 'office_name']), '')
    FROM contacts
    WHERE kind = 'agent' AND is_active
), announced AS (
    SELECT provider, f[1], f[2], f[3], f[4], f[5] FROM xml_records WHERE entity = 'agent'
    UNION ALL
    SELECT
        provider, nullif(r ->> 'ListAgentFullName', ''), nullif(r ->> 'ListAgentEmail', ''),
        nullif(r ->> 'ListAgentPreferredPhone', ''), nullif(r ->> 'ListAgentStateLicense', ''),
        nullif(r ->> 'ListOfficeName', '')
    FROM json_records WHERE entity = 'agent'
)
SELECT *, 'surplus' AS outcome FROM (SELECT * FROM stored EXCEPT SELECT * FROM announced)
UNION ALL
SELECT *, 'missing' FROM (SELECT * FROM announced EXCEPT SELECT * FROM stored)
