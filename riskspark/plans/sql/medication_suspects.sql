WITH hist AS (
{{hcc_coding_history}}
),
c AS (SELECT DISTINCT list_name, code_system, code FROM code_lists
      WHERE lower(list_name) = 'antidepressant medication'),
meds AS (SELECT person_id, payer, data_source, 'ndc' AS code_system, ndc_code AS code,
                coalesce(dispensing_date, paid_date) AS d FROM pharmacy_claim),
descr AS (SELECT DISTINCT hcc_code, hcc_description FROM hcc_catalog
          WHERE model_version = 'HCC-V28' AND hcc_description IS NOT NULL)
SELECT DISTINCT m.person_id, m.payer, m.data_source, 'HCC-V28' AS model_version, '155' AS hcc_code,
       descr.hcc_description, 'Medication suspect' AS reason,
       c.list_name || m.code || ') dispensed on ' || strftime(m.d, '%Y-%m-%d') AS contributing_factor,
       m.d AS suspect_date, h.current_year_billed
FROM meds m
JOIN c ON c.code_system = m.code_system AND c.code = m.code
JOIN descr ON descr.hcc_code = '155'
LEFT JOIN hist h ON h.person_id = m.person_id AND h.payer = m.payer AND h.data_source = m.data_source
 AND h.model_version = 'HCC-V28' AND h.hcc_code = '155'
WHERE m.d >= DATE '2020-12-31'
