SELECT DISTINCT lab_result_id, person_id, 'clinical source' AS payer,
  CASE WHEN coalesce(normalized_component_code, source_component_code) IS NOT NULL
       THEN lower(coalesce(normalized_component_type, source_component_type))
       ELSE lower(coalesce(normalized_order_type, source_order_type)) END AS code_type,
  CASE WHEN coalesce(normalized_component_code, source_component_code) IS NOT NULL
       THEN coalesce(normalized_component_code, source_component_code)
       ELSE coalesce(normalized_order_code, source_order_code) END AS code,
  status, result, result_datetime, data_source
FROM lab_result
