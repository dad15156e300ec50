WITH base AS (
  SELECT person_id, payer, data_source, claim_id, recorded_date, condition_type,
         lower(code_system) AS code_type, normalized_code AS code
  FROM conditions
),
sm AS (SELECT DISTINCT code AS snomed, map_target FROM code_lists
       WHERE list_name = 'snomed_icd_10_map' AND map_group = '1'
         AND lower(map_rule) IN ('true', 'otherwise true')),
sc AS (
  SELECT DISTINCT * FROM (
    SELECT person_id, payer, data_source, claim_id, recorded_date, condition_type, code_type, code
    FROM base WHERE code_type IS NOT NULL AND code_type <> 'snomed-ct'
    UNION ALL
    SELECT b.person_id, b.payer, b.data_source, b.claim_id, b.recorded_date, b.condition_type,
           'icd-10-cm', sm.map_target
    FROM base b JOIN sm ON b.code = sm.snomed WHERE b.code_type = 'snomed-ct')
),
pairs AS (
  SELECT payment_year, diagnosis_code, 'HCC-V24' AS model_version, hcc_v24 AS hcc_code
  FROM icd_hcc_map WHERE hcc_v24_flag = 'Yes' AND hcc_v24 IS NOT NULL
  UNION
  SELECT payment_year, diagnosis_code, 'HCC-V28', hcc_v28
  FROM icd_hcc_map WHERE hcc_v28_flag = 'Yes' AND hcc_v28 IS NOT NULL
),
hmap AS (
  SELECT * FROM pairs UNION
  SELECT payment_year + 1, diagnosis_code, model_version, hcc_code FROM pairs
  WHERE payment_year = (SELECT max(payment_year) FROM icd_hcc_map)
),
descr AS (SELECT DISTINCT hcc_code, hcc_description FROM hcc_catalog WHERE model_version = 'HCC-V28')
SELECT DISTINCT sc.person_id, sc.payer, sc.data_source, sc.claim_id, sc.recorded_date,
       sc.condition_type, sc.code AS icd_10_cm_code, h.model_version, h.hcc_code,
       CASE WHEN h.model_version = 'HCC-V28' THEN d.hcc_description END AS hcc_description
FROM sc JOIN hmap h ON h.diagnosis_code = sc.code AND h.payment_year = year(sc.recorded_date) + 1
LEFT JOIN descr d ON d.hcc_code = h.hcc_code
WHERE sc.code_type = 'icd-10-cm'
