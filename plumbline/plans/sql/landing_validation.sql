SELECT file_path, record_no, provider, listing_id, outcome, broken_fields
FROM gated_envelopes
WHERE is_real
