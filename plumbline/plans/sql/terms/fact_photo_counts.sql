-- Each warehouse listing's photo rows: all of them, and the delivered ones.
SELECT
    f.provider, f.listing_id, f.publishable,
    count(p.resourcerecordkey) AS photos,
    count(p.mediaurl) FILTER (p.mediastatus = 'Valid' AND p.delivery_code = 200) AS delivered
FROM latest_facts f
LEFT JOIN dim_photos p ON p.provider = f.provider AND p.resourcerecordkey = f.listingkeynumeric
GROUP BY ALL
