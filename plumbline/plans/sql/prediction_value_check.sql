SELECT
    count(*) AS checked,
    count(*) FILTER (ratio < 0.85 OR ratio > 1.15) AS ratio_faults,
    count(*) FILTER (curve_fault) AS curve_faults,
    ratio_faults / nullif(checked, 0) AS ratio_fault_rate,
    curve_faults / nullif(checked, 0) AS curve_fault_rate,
    checked > 0 AND ratio_faults = 0 AND curve_faults = 0 AS passed
FROM prediction_pairs
