-- The warehouse open houses of publishable listings.
SELECT f.listing_id, e.*
FROM latest_facts f
JOIN open_houses e ON e.provider = f.provider AND e.listingkeynumeric = f.listingkeynumeric
WHERE f.publishable AND e.store = 'warehouse'
