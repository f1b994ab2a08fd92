SELECT * EXCLUDE (quotient, curve_fault) FROM prediction_pairs WHERE ratio < 0.85 OR ratio > 1.15
