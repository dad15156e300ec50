WITH demo AS (
{{demographic_factors}}
),
hier AS (
{{hierarchical_hccs}}
),
m AS (SELECT * FROM demo WHERE enrollment_status <> 'New'),
n AS (
  SELECT m.person_id, m.payer, m.data_source, m.payment_year, m.collection_end_date,
         m.model_version, m.enrollment_status, m.institutional_status, m.medicaid_status,
         m.dual_status, m.orec, count(*) AS k
  FROM m JOIN hier h ON h.person_id = m.person_id AND h.payer = m.payer
   AND h.data_source = m.data_source AND h.model_version = m.model_version
   AND h.collection_end_date = m.collection_end_date
  GROUP BY ALL
)
SELECT m.person_id, m.payer, m.data_source, m.payment_year, m.collection_end_date, m.model_version,
       c.factor_type, CAST(c.coefficient AS DECIMAL(28, 6)) AS coefficient, c.payment_hcc_count,
       c.description
FROM n AS m
JOIN hcc_coefficients c ON c.factor_set = 'payment_hcc_count'
 AND c.payment_hcc_count = CASE WHEN m.k >= 10 THEN '>=10' ELSE CAST(m.k AS VARCHAR) END
 AND c.model_version = m.model_version AND c.enrollment_status = m.enrollment_status
       AND c.institutional_status = m.institutional_status
       AND (m.institutional_status = 'Yes'
            OR (c.medicaid_status = m.medicaid_status AND c.dual_status = m.dual_status
                AND c.orec = m.orec))
