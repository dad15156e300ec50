WITH le AS (
{{latest_eligibility}}
),
annual AS (
{{patient_risk_scores}}
),
pat AS (SELECT DISTINCT person_id, data_source FROM patient WHERE birth_date IS NOT NULL)
SELECT le.person_id, le.payer, le.data_source, le.payment_year,
       CASE WHEN pat.person_id IS NULL THEN 'no patient row' ELSE 'no demographic match' END AS reason
FROM le
LEFT JOIN pat ON pat.person_id = le.person_id AND pat.data_source = le.data_source
WHERE le.payment_year = 2026
  AND NOT EXISTS (SELECT 1 FROM annual s WHERE s.person_id = le.person_id
                    AND s.payer IS NOT DISTINCT FROM le.payer AND s.data_source = le.data_source)
