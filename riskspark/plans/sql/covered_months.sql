WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
years AS (SELECT DISTINCT CAST(y AS INTEGER) + 1 AS payment_year
          FROM b, range(year(lo), year(hi) + 1) AS t(y) WHERE lo IS NOT NULL),
spans AS (
  SELECT DISTINCT person_id, payer, enrollment_start_date, enrollment_end_date,
         original_reason_entitlement_code, dual_status_code, medicare_status_code,
         enrollment_status, long_term_institutional_flag, institutional_snp_flag, data_source
  FROM eligibility WHERE lower(payer_type) = 'medicare' OR payer_type IS NULL
),
sby AS (
  SELECT s.person_id, s.payer, s.data_source, y.payment_year,
         greatest(s.enrollment_start_date, make_date(y.payment_year - 1, 1, 1)) AS cs,
         least(coalesce(s.enrollment_end_date, make_date(y.payment_year, 12, 31)),
               make_date(y.payment_year, 12, 31)) AS ce
  FROM spans s JOIN years y
    ON s.enrollment_start_date <= make_date(y.payment_year, 12, 31)
   AND (s.enrollment_end_date IS NULL OR s.enrollment_end_date >= make_date(y.payment_year - 1, 1, 1))
),
months AS (
  SELECT person_id, payer, data_source, payment_year,
         unnest(generate_series(CAST(date_trunc('month', cs) AS TIMESTAMP),
                                CAST(date_trunc('month', ce) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
  FROM sby WHERE ce >= cs
),
k AS (SELECT DISTINCT person_id, payer, data_source, payment_year FROM sby)
SELECT k.person_id, k.payer, k.data_source, k.payment_year,
       CAST(count(DISTINCT m.m) AS INTEGER) AS covered_months
FROM k LEFT JOIN months m
  ON k.person_id = m.person_id AND k.payer IS NOT DISTINCT FROM m.payer
 AND k.data_source = m.data_source AND k.payment_year = m.payment_year
GROUP BY k.person_id, k.payer, k.data_source, k.payment_year
