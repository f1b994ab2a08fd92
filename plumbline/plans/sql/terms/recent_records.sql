-- The comparable listing records of the last 24 hours, less the grace period.
SELECT *
FROM listing_records
WHERE comparable
    AND modified_at BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00Z' AND TIMESTAMPTZ '2024-01-30 23:50:00Z'
