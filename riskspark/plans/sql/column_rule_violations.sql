SELECT 'eligibility' AS table_name, 'person_id' AS column_name, 'not_null' AS rule, 'error' AS severity,
       count(*) FILTER (WHERE person_id IS NULL) AS violations FROM eligibility
UNION ALL SELECT 'eligibility', 'data_source', 'not_null', 'error', count(*) FILTER (WHERE data_source IS NULL) FROM eligibility
UNION ALL SELECT 'eligibility', 'enrollment_start_date', 'not_null', 'error', count(*) FILTER (WHERE enrollment_start_date IS NULL) FROM eligibility
UNION ALL SELECT 'eligibility', 'payer', 'not_null', 'warning', count(*) FILTER (WHERE payer IS NULL) FROM eligibility
UNION ALL SELECT 'patient', 'sex', 'accepted_values', 'warning', count(*) FILTER (WHERE sex IS NULL OR sex NOT IN ('female', 'male')) FROM patient
UNION ALL SELECT 'medical_claim', 'claim_type', 'accepted_values', 'warning', count(*) FILTER (WHERE claim_type IS NULL OR claim_type NOT IN ('professional', 'institutional')) FROM medical_claim
UNION ALL SELECT 'medical_claim', 'claim_start_date', 'not_null', 'error', count(*) FILTER (WHERE claim_start_date IS NULL) FROM medical_claim
UNION ALL SELECT 'conditions', 'code_system', 'accepted_values', 'warning', count(*) FILTER (WHERE code_system IS NULL OR code_system NOT IN ('icd-10-cm', 'snomed-ct')) FROM conditions
UNION ALL SELECT 'conditions', 'normalized_code', 'not_null', 'warning', count(*) FILTER (WHERE normalized_code IS NULL) FROM conditions
UNION ALL SELECT 'lab_result', 'status', 'accepted_values', 'warning', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('final', 'amended', 'cancelled', 'entered-in-error', 'preliminary')) FROM lab_result
