WITH demo AS (
{{demographic_factors}}
),
hier AS (
{{hierarchical_hccs}}
),
disease AS (
{{disease_factors}}
),
pairs AS (
{{disease_interaction_factors}}
),
counts AS (
{{hcc_count_factors}}
),
enrol AS (
{{enrollment_interaction_factors}}
),
disabled AS (
  SELECT m.person_id, m.payer, m.data_source, m.payment_year, m.collection_end_date,
         m.model_version, c.factor_type, CAST(c.coefficient AS DECIMAL(28, 6)) AS coefficient
  FROM demo m
  JOIN hier h ON h.person_id = m.person_id AND h.payer = m.payer AND h.data_source = m.data_source
   AND h.model_version = m.model_version AND h.collection_end_date = m.collection_end_date
  JOIN hcc_coefficients c ON c.factor_set = 'disabled_interaction'
   AND c.model_version = m.model_version AND c.enrollment_status = m.enrollment_status
   AND c.institutional_status = m.institutional_status AND c.hcc_code = h.hcc_code
  WHERE m.orec <> 'Aged'
    AND m.age_group NOT IN ('65-69', '70-74', '75-79', '80-84', '85-89', '90-94', '>=95')
),
ledger AS (
  SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version,
         factor_type, coefficient FROM demo
  UNION ALL SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version,
         factor_type, coefficient FROM disease
  UNION ALL SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version,
         factor_type, coefficient FROM pairs
  UNION ALL SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version,
         factor_type, coefficient FROM counts
  UNION ALL SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version,
         factor_type, coefficient FROM enrol
  UNION ALL SELECT * FROM disabled
)
SELECT person_id, payer, data_source, factor_type, model_version, payment_year,
       make_date(payment_year - 1, 1, 1) AS collection_start_date, collection_end_date,
       CAST(sum(coefficient) AS DECIMAL(28, 6)) AS raw_risk_score
FROM ledger
GROUP BY person_id, payer, data_source, factor_type, model_version, payment_year,
         collection_end_date
