SELECT provider, listing_id, publishable, servable, still_open
FROM latest_facts
WHERE publishable OR servable OR still_open
