SELECT person_id, payer, data_source, 'ndc' AS code_system, ndc_code AS code,
       coalesce(dispensing_date, paid_date) AS dispensing_date
FROM pharmacy_claim
UNION ALL
SELECT person_id, 'clinical source', data_source, 'ndc', ndc_code, dispensing_date
FROM medication WHERE ndc_code IS NOT NULL
UNION ALL
SELECT person_id, 'clinical source', data_source, 'rxnorm', rxnorm_code, dispensing_date
FROM medication WHERE rxnorm_code IS NOT NULL
UNION ALL
SELECT person_id, 'clinical source', data_source, lower(source_code_type), source_code, dispensing_date
FROM medication WHERE lower(source_code_type) IN ('ndc', 'rxnorm')
