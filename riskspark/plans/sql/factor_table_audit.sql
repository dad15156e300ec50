SELECT 'row_count' AS check_name, model_version, factor_set, count(*) AS n
FROM hcc_coefficients GROUP BY model_version, factor_set
UNION ALL
SELECT 'institutional_status_mismatch', model_version, factor_set, count(*)
FROM hcc_coefficients
WHERE institutional_status = 'Yes' AND enrollment_status IS DISTINCT FROM 'Institutional'
GROUP BY model_version, factor_set
UNION ALL
SELECT 'zero_disabled_new_enrollee', model_version, 'demographic', count(*)
FROM hcc_coefficients
WHERE factor_set = 'demographic' AND enrollment_status = 'New' AND orec = 'Disabled'
  AND age_group IN ('0-34', '35-44', '45-54', '55-59', '60-64')
  AND (coefficient IS NULL OR coefficient = 0)
GROUP BY model_version
