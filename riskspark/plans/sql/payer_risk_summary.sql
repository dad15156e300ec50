WITH annual AS (
{{patient_risk_scores}}
)
SELECT payer, data_source, payment_year, count(*) AS scored_members,
       avg(CAST(payment_risk_score AS DOUBLE)) AS avg_payment_risk_score,
       sum(payment_risk_score_weighted_by_months) AS total_weighted_score,
       sum(member_months) AS total_member_months
FROM annual GROUP BY payer, data_source, payment_year
