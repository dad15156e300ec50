WITH hist AS (
{{hcc_coding_history}}
),
sc AS (
{{suspect_conditions}}
),
c AS (SELECT DISTINCT list_name, lower(list_name) AS concept, code_system, code FROM code_lists
      WHERE lower(list_name) IN ('diabetes', 'chronic kidney disease, stage 1',
                                 'chronic kidney disease, stage 2')),
rows AS (
  SELECT sc.person_id, sc.payer, sc.data_source, sc.recorded_date, sc.code, c.list_name,
         CASE WHEN c.concept = 'diabetes' THEN 'dm' ELSE 'ckd' END AS kind
  FROM sc JOIN c ON c.code_system = sc.code_type AND c.code = sc.code
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, payer, data_source, kind
                               ORDER BY recorded_date DESC NULLS LAST, code DESC, list_name DESC) AS rn
  FROM rows
),
dm AS (SELECT * FROM ranked WHERE kind = 'dm' AND rn = 1),
ckd AS (SELECT * FROM ranked WHERE kind = 'ckd' AND rn = 1),
descr AS (SELECT DISTINCT hcc_code, hcc_description FROM hcc_catalog
          WHERE model_version = 'HCC-V28' AND hcc_description IS NOT NULL)
SELECT DISTINCT dm.person_id, dm.payer, dm.data_source, 'HCC-V28' AS model_version, '37' AS hcc_code,
       descr.hcc_description, 'Comorbidity suspect' AS reason,
       dm.list_name || ' (' || dm.code || ') on ' || strftime(dm.recorded_date, '%Y-%m-%d')
         || ') and ' || ckd.list_name || ' (' || ckd.code || ') on '
         || strftime(ckd.recorded_date, '%Y-%m-%d') AS contributing_factor,
       dm.recorded_date AS suspect_date, h.current_year_billed
FROM dm JOIN ckd ON ckd.person_id = dm.person_id AND ckd.payer IS NOT DISTINCT FROM dm.payer
 AND ckd.data_source = dm.data_source
JOIN descr ON descr.hcc_code = '37'
LEFT JOIN hist h ON h.person_id = dm.person_id AND h.payer = dm.payer
 AND h.data_source = dm.data_source AND h.model_version = 'HCC-V28' AND h.hcc_code = '37'
WHERE year(dm.recorded_date) = year(ckd.recorded_date)
