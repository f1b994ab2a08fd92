SELECT
    region_type, region_key, source_name,
    count(*) OVER (PARTITION BY region_type, region_key, source_name) AS absent,
    if(s.days_on_market > 0, s.listing_id, 'NA') AS listing_id,
    if(s.days_on_market > 0, s.days_on_market, 0) AS days_on_market,
    if(s.days_on_market > 0, concat(address, ', ', city, ', ', zip_code), 'NA') AS full_address
FROM sampled_rows s
WHERE NOT is_found AND NOT EXISTS (SELECT 1 FROM fact_listings f WHERE f.mlsid = s.listing_id)
QUALIFY row_number() OVER (
    PARTITION BY region_type, region_key, source_name
    ORDER BY s.days_on_market DESC NULLS LAST, s.listing_id
) = 1
