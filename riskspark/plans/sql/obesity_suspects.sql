WITH hist AS (
{{hcc_coding_history}}
),
sc AS (
{{suspect_conditions}}
),
bc AS (SELECT DISTINCT code_system, code FROM code_lists WHERE lower(list_name) = 'bmi'),
rc AS (SELECT DISTINCT list_name, lower(list_name) AS concept, code_system, code FROM code_lists
       WHERE lower(list_name) IN ('obstructive sleep apnea', 'diabetes', 'essential hypertension')),
bmi AS (
  SELECT o.person_id, o.data_source, o.observation_date AS d, CAST(o.result AS DOUBLE) AS v
  FROM (SELECT person_id, data_source, observation_date, result,
               lower(coalesce(normalized_code_type, source_code_type)) AS code_type,
               coalesce(normalized_code, source_code) AS code FROM observation) o
  JOIN bc ON bc.code_system = o.code_type AND bc.code = o.code
  WHERE regexp_full_match(o.result, '[+-]?([0-9]*\.)?[0-9]+')
),
conds AS (
  SELECT DISTINCT sc.person_id, sc.payer, sc.recorded_date, sc.code, rc.list_name, rc.concept
  FROM sc JOIN rc ON rc.code_system = sc.code_type AND rc.code = sc.code
),
rows AS (
  SELECT b.person_id, c.payer, b.data_source, b.d AS suspect_date,
         'BMI result ' || CAST(CAST(b.v AS DECIMAL(28, 6)) AS VARCHAR) || ' with ' || c.list_name
           || '(' || c.code || ' on ' || strftime(c.recorded_date, '%Y-%m-%d') || ')'
           AS contributing_factor
  FROM bmi b JOIN conds c ON c.person_id = b.person_id AND year(c.recorded_date) = year(b.d)
  WHERE (c.concept = 'obstructive sleep apnea' AND b.v >= 30)
     OR (c.concept IN ('diabetes', 'essential hypertension') AND b.v >= 35)
  UNION ALL
  SELECT person_id, 'clinical source', data_source, d,
         'BMI result ' || CAST(CAST(v AS DECIMAL(28, 6)) AS VARCHAR)
  FROM bmi WHERE v >= 40
),
descr AS (SELECT DISTINCT hcc_code, hcc_description FROM hcc_catalog
          WHERE model_version = 'HCC-V28' AND hcc_description IS NOT NULL)
SELECT r.person_id, r.payer, r.data_source, 'HCC-V28' AS model_version, '48' AS hcc_code,
       descr.hcc_description, 'Observation suspect' AS reason, r.contributing_factor,
       r.suspect_date, h.current_year_billed
FROM (SELECT DISTINCT * FROM rows) r
JOIN descr ON descr.hcc_code = '48'
LEFT JOIN hist h ON h.person_id = r.person_id AND h.data_source = r.data_source
 AND h.model_version = 'HCC-V28' AND h.hcc_code = '48'
