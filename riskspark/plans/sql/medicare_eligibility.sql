SELECT DISTINCT person_id, payer, enrollment_start_date, enrollment_end_date,
       original_reason_entitlement_code, dual_status_code, medicare_status_code,
       enrollment_status, long_term_institutional_flag, institutional_snp_flag, data_source
FROM eligibility
WHERE lower(payer_type) = 'medicare' OR payer_type IS NULL
