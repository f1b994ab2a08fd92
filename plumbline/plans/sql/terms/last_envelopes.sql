-- Each listing's last envelope.
SELECT *
FROM gated_envelopes
WHERE provider <> '' AND listing_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY provider, listing_id ORDER BY landed_at DESC, file_path DESC, record_no DESC
) = 1
