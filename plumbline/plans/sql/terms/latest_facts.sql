-- Each listing's latest fact row, with the three publishing modes.
SELECT
    *,
    mlsid AS listing_id,
    NOT is_duplicated AND NOT is_filter AS unflagged,
    unflagged AND housetype <> 'UNSUPPORTED' AND zipcode IS NOT NULL
        AND internetentirelistingdisplay AS displayable,
    (displayable AND house_status IN ('Active', 'Pending')) IS TRUE AS publishable,
    (displayable AND house_status NOT IN ('UNKNOWN', 'Sold')) IS TRUE AS servable,
    (unflagged AND status NOT IN ('Withdrawn', 'Canceled', 'Closed', 'Expired', 'Delete')) IS TRUE
        AS still_open
FROM fact_listings
WHERE provider <> '' AND mlsid <> ''
QUALIFY row_number() OVER (
    PARTITION BY provider, mlsid
    ORDER BY modificationtimestamp DESC NULLS LAST, dw_update_time DESC NULLS LAST
) = 1
