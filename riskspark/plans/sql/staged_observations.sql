SELECT person_id, 'clinical source' AS payer, observation_date, result,
       lower(coalesce(normalized_code_type, source_code_type)) AS code_type,
       coalesce(normalized_code, source_code) AS code, data_source
FROM observation
