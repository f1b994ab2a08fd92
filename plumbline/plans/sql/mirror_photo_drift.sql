SELECT * EXCLUDE (updated_at) FROM photo_drifts
