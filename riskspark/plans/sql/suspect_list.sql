WITH la AS (
{{suspect_list_all}}

)
SELECT person_id, payer, data_source, model_version, hcc_code, hcc_description, reason, contributing_factor, suspect_date
FROM la WHERE NOT coalesce(current_year_billed, false)
