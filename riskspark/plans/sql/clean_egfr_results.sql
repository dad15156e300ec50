WITH labs AS (
  SELECT lab_result_id, person_id, data_source, status, result, result_datetime,
    CASE WHEN coalesce(normalized_component_code, source_component_code) IS NOT NULL
         THEN lower(coalesce(normalized_component_type, source_component_type))
         ELSE lower(coalesce(normalized_order_type, source_order_type)) END AS code_type,
    CASE WHEN coalesce(normalized_component_code, source_component_code) IS NOT NULL
         THEN coalesce(normalized_component_code, source_component_code)
         ELSE coalesce(normalized_order_code, source_order_code) END AS code
  FROM lab_result
),
c AS (SELECT DISTINCT code_system, code FROM code_lists
      WHERE lower(list_name) = 'estimated glomerular filtration rate'),
e AS (SELECT DISTINCT l.* FROM labs l JOIN c ON l.code_type = c.code_system AND l.code = c.code),
s AS (SELECT *, trim(CASE WHEN contains(result, '@') THEN replace(result, '@', '')
                          ELSE replace(result, 'mL/min/1.73m2', '') END) AS stripped
      FROM e
      WHERE result IS NOT NULL AND status IS NOT NULL
        AND status NOT IN ('cancelled', 'entered-in-error')),
p AS (SELECT *, CASE
        WHEN regexp_full_match(result, '[+-]?([0-9]*\.)?[0-9]+') THEN result
        WHEN contains(result, 'unsatisfactory specimen') OR contains(result, '>')
             OR contains(result, '<') THEN NULL
        WHEN regexp_full_match(stripped, '[+-]?([0-9]*\.)?[0-9]+') THEN stripped END AS parsed
      FROM s)
SELECT DISTINCT lab_result_id, person_id, data_source, code,
       CAST(result_datetime AS DATE) AS result_date, CAST(parsed AS DOUBLE) AS result_value
FROM p WHERE parsed IS NOT NULL
