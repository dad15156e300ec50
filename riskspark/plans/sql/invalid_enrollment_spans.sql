SELECT *, 'end_before_start' AS rule FROM eligibility WHERE enrollment_end_date < enrollment_start_date
UNION ALL
SELECT *, 'null_payer' FROM eligibility WHERE payer IS NULL
UNION ALL
SELECT *, 'not_medicare' FROM eligibility WHERE payer_type IS NOT NULL AND lower(payer_type) <> 'medicare'
