WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
years AS (SELECT CAST(y AS INTEGER) + 1 AS payment_year
          FROM b, range(year(lo), year(hi) + 1) AS t(y) WHERE lo IS NOT NULL),
spans AS (
  SELECT DISTINCT person_id, payer, enrollment_start_date, enrollment_end_date,
         original_reason_entitlement_code, dual_status_code, medicare_status_code,
         enrollment_status, long_term_institutional_flag, institutional_snp_flag, data_source
  FROM eligibility WHERE lower(payer_type) = 'medicare' OR payer_type IS NULL
),
sby AS (
  SELECT s.*, y.payment_year FROM spans s JOIN years y
    ON s.enrollment_start_date <= make_date(y.payment_year, 12, 31)
   AND (s.enrollment_end_date IS NULL OR s.enrollment_end_date >= make_date(y.payment_year - 1, 1, 1))
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY person_id, payer, data_source, payment_year
    ORDER BY enrollment_end_date IS NULL DESC, enrollment_end_date DESC, enrollment_start_date DESC,
             original_reason_entitlement_code ASC NULLS LAST, dual_status_code ASC NULLS LAST,
             medicare_status_code ASC NULLS LAST, enrollment_status ASC NULLS LAST,
             long_term_institutional_flag ASC NULLS LAST, institutional_snp_flag ASC NULLS LAST) AS rn
  FROM sby
)
SELECT person_id, payer, data_source, payment_year, enrollment_start_date, enrollment_end_date,
       original_reason_entitlement_code, dual_status_code, medicare_status_code, enrollment_status,
       long_term_institutional_flag, institutional_snp_flag
FROM ranked WHERE rn = 1
