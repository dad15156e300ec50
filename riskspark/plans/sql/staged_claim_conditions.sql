SELECT DISTINCT claim_id, person_id, payer, recorded_date, condition_type,
       code_system AS code_type, normalized_code AS code, data_source
FROM conditions
