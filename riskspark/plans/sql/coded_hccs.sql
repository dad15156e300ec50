WITH cwh AS (
{{conditions_with_hcc}}
),
ed AS (
{{eligible_diagnoses}}
),
keys AS (SELECT DISTINCT person_id, payer, data_source, claim_id FROM ed)
SELECT DISTINCT c.person_id, c.payer, c.data_source, c.claim_id, c.recorded_date, c.model_version,
       c.hcc_code, c.hcc_description, 'prior coding history' AS reason, 'coded' AS hcc_type,
       'payer' AS hcc_source, 0 AS suspect_hcc_flag,
       CASE WHEN k.claim_id IS NOT NULL THEN 1 ELSE 0 END AS eligible_claim_flag
FROM cwh c
LEFT JOIN keys k ON k.person_id = c.person_id AND k.payer = c.payer
 AND k.data_source = c.data_source AND k.claim_id = c.claim_id
WHERE c.condition_type IN ('billing_diagnosis', 'discharge_diagnosis')
