SELECT
    document_id, provider, listing_id, status AS listing_status, price, address1, zip_code,
    to_timestamp(list_date) AS listed_at, to_timestamp(updated_at) AS changed_at,
    photo_count::INT AS photo_count, event_count::INT AS event_count,
    agent.agent_name, agent.office_name
FROM flat_documents
