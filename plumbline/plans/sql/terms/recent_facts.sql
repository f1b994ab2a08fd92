-- The publishable listings that changed strictly inside the same window.
SELECT provider, listing_id
FROM latest_facts
WHERE publishable
    AND modificationtimestamp > TIMESTAMPTZ '2024-01-30 00:00:00Z'
    AND modificationtimestamp < TIMESTAMPTZ '2024-01-30 23:50:00Z'
