WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
periods AS (
  SELECT CAST(year(m) + 1 AS INTEGER) AS payment_year, CAST(last_day(m) AS DATE) AS collection_end_date
  FROM (SELECT CAST(unnest(generate_series(CAST(make_date(year(lo), 1, 1) AS TIMESTAMP),
                                           CAST(date_trunc('month', hi) AS TIMESTAMP),
                                           INTERVAL 1 MONTH)) AS DATE) AS m
        FROM b WHERE lo IS NOT NULL)
),
years AS (SELECT DISTINCT payment_year FROM periods),
spans AS (
  SELECT DISTINCT person_id, payer, enrollment_start_date, enrollment_end_date,
         original_reason_entitlement_code, dual_status_code, medicare_status_code,
         enrollment_status, long_term_institutional_flag, institutional_snp_flag, data_source
  FROM eligibility WHERE lower(payer_type) = 'medicare' OR payer_type IS NULL
),
sby AS (
  SELECT s.*, y.payment_year,
         greatest(s.enrollment_start_date, make_date(y.payment_year - 1, 1, 1)) AS cs,
         least(coalesce(s.enrollment_end_date, make_date(y.payment_year, 12, 31)),
               make_date(y.payment_year, 12, 31)) AS ce
  FROM spans s JOIN years y
    ON s.enrollment_start_date <= make_date(y.payment_year, 12, 31)
   AND (s.enrollment_end_date IS NULL OR s.enrollment_end_date >= make_date(y.payment_year - 1, 1, 1))
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY person_id, payer, data_source, payment_year
      ORDER BY enrollment_end_date IS NULL DESC, enrollment_end_date DESC, enrollment_start_date DESC,
               original_reason_entitlement_code ASC NULLS LAST, dual_status_code ASC NULLS LAST,
               medicare_status_code ASC NULLS LAST, enrollment_status ASC NULLS LAST,
               long_term_institutional_flag ASC NULLS LAST, institutional_snp_flag ASC NULLS LAST) AS rn
    FROM sby) WHERE rn = 1
),
months AS (
  SELECT person_id, payer, data_source, payment_year,
         unnest(generate_series(CAST(date_trunc('month', cs) AS TIMESTAMP),
                                CAST(date_trunc('month', ce) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
  FROM sby WHERE ce >= cs
),
cm AS (
  SELECT k.person_id, k.payer, k.data_source, k.payment_year, count(DISTINCT m.m) AS covered
  FROM (SELECT DISTINCT person_id, payer, data_source, payment_year FROM sby) k
  LEFT JOIN months m ON k.person_id = m.person_id AND k.payer = m.payer
   AND k.data_source = m.data_source AND k.payment_year = m.payment_year
  WHERE k.payer IS NOT NULL
  GROUP BY ALL
)
SELECT l.person_id, l.payer, l.data_source, l.payment_year, p.collection_end_date,
       CAST(cm.covered AS INTEGER) AS covered_months,
       coalesce(l.enrollment_status,
                CASE WHEN cm.covered IS NULL THEN 'New'
                     WHEN cm.covered < month(p.collection_end_date) THEN 'New'
                     ELSE 'Continuing' END) AS enrollment_status,
       (l.enrollment_status IS NULL AND cm.covered IS NULL) AS enrollment_status_default
FROM latest l
JOIN periods p ON p.payment_year = l.payment_year
LEFT JOIN cm ON cm.person_id = l.person_id AND cm.payer = l.payer
 AND cm.data_source = l.data_source AND cm.payment_year = l.payment_year
