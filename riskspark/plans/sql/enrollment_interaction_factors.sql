WITH demo AS (
{{demographic_factors}}
),
c AS (SELECT * FROM hcc_coefficients WHERE factor_set = 'enrollment_interaction')
SELECT m.person_id, m.payer, m.data_source, m.payment_year, m.collection_end_date, m.model_version,
       c.factor_type, CAST(c.coefficient AS DECIMAL(28, 6)) AS coefficient, c.description
FROM demo m JOIN c ON c.model_version = m.model_version AND c.gender = m.gender
 AND c.enrollment_status = m.enrollment_status AND c.medicaid_status = m.medicaid_status
 AND c.dual_status = m.dual_status AND c.institutional_status = m.institutional_status
WHERE m.originally_disabled = 'Yes' AND m.institutional_status = 'No'
UNION ALL
SELECT m.person_id, m.payer, m.data_source, m.payment_year, m.collection_end_date, m.model_version,
       c.factor_type, CAST(c.coefficient AS DECIMAL(28, 6)), c.description
FROM demo m JOIN c ON c.model_version = m.model_version
 AND c.enrollment_status = m.enrollment_status AND c.institutional_status = m.institutional_status
WHERE m.institutional_status = 'Yes' AND m.medicaid_status = 'Yes'
