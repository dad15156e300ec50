WITH la AS (
{{suspect_list_all}}
)
SELECT DISTINCT person_id, payer, data_source, CAST(NULL AS VARCHAR) AS claim_id,
       suspect_date AS recorded_date, model_version, hcc_code, hcc_description, reason,
       'suspect' AS hcc_type, 'payer' AS hcc_source, 1 AS suspect_hcc_flag, 1 AS eligible_claim_flag
FROM la WHERE reason <> 'Prior coding history'
