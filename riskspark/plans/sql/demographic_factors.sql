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
),
status AS (
  SELECT l.*, p.collection_end_date,
         coalesce(l.enrollment_status,
                  CASE WHEN cm.covered IS NULL THEN 'New'
                       WHEN cm.covered < month(p.collection_end_date) THEN 'New'
                       ELSE 'Continuing' END) AS status,
         (l.enrollment_status IS NULL AND cm.covered IS NULL) AS status_default
  FROM latest l
  JOIN periods p ON p.payment_year = l.payment_year
  LEFT JOIN cm ON cm.person_id = l.person_id AND cm.payer = l.payer
   AND cm.data_source = l.data_source AND cm.payment_year = l.payment_year
),
pat AS (SELECT person_id, data_source, any_value(sex) AS sex, any_value(birth_date) AS birth_date
        FROM patient WHERE birth_date IS NOT NULL GROUP BY person_id, data_source),
aged AS (
  SELECT s.*, pat.sex,
         CAST(floor(datediff('day', pat.birth_date, make_date(s.payment_year, 2, 1)) / 365.25) AS INTEGER) AS age
  FROM status s JOIN pat ON pat.person_id = s.person_id AND pat.data_source = s.data_source
),
banded AS (
  SELECT *,
    CASE WHEN age < 0 THEN NULL
         WHEN status = 'New' THEN
           CASE WHEN age < 35 THEN '0-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
                WHEN age < 60 THEN '55-59' WHEN age < 64 THEN '60-64'
                WHEN age = 64 AND (original_reason_entitlement_code IS NULL
                                   OR original_reason_entitlement_code = '0') THEN '65'
                WHEN age = 64 THEN '60-64'
                WHEN age BETWEEN 65 AND 69 THEN CAST(age AS VARCHAR)
                WHEN age < 75 THEN '70-74' WHEN age < 80 THEN '75-79' WHEN age < 85 THEN '80-84'
                WHEN age < 90 THEN '85-89' WHEN age < 95 THEN '90-94' ELSE '>=95' END
         ELSE
           CASE WHEN age < 35 THEN '0-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
                WHEN age < 60 THEN '55-59' WHEN age < 65 THEN '60-64' WHEN age < 70 THEN '65-69'
                WHEN age < 75 THEN '70-74' WHEN age < 80 THEN '75-79' WHEN age < 85 THEN '80-84'
                WHEN age < 90 THEN '85-89' WHEN age < 95 THEN '90-94' ELSE '>=95' END
    END AS age_group
  FROM aged
),
seg AS (
SELECT person_id, payer, data_source, payment_year, collection_end_date,
       make_date(payment_year - 1, 1, 1) AS collection_start_date,
       status AS enrollment_status,
       CASE WHEN sex = 'female' THEN 'Female' WHEN sex = 'male' THEN 'Male' END AS gender,
       age_group,
       CASE WHEN dual_status_code IN ('01', '02', '03', '04', '05', '06', '08') THEN 'Yes' ELSE 'No' END
         AS medicaid_status,
       CASE WHEN dual_status_code IN ('02', '04', '08') THEN 'Full'
            WHEN dual_status_code IN ('01', '03', '05', '06') THEN 'Partial' ELSE 'Non' END AS dual_status,
       CASE WHEN original_reason_entitlement_code = '0' THEN 'Aged'
            WHEN original_reason_entitlement_code IN ('1', '2', '3') AND age >= 65 THEN 'Aged'
            WHEN original_reason_entitlement_code IN ('1', '2', '3') THEN 'Disabled'
            WHEN original_reason_entitlement_code IS NULL AND medicare_status_code IN ('10', '11', '31') THEN 'Aged'
            WHEN original_reason_entitlement_code IS NULL
                 AND (medicare_status_code IN ('20', '21') OR medicare_status_code IS NULL)
                 THEN CASE WHEN age >= 65 THEN 'Aged' ELSE 'Disabled' END
       END AS orec,
       CASE WHEN age >= 65 AND (original_reason_entitlement_code = '1'
                                OR (original_reason_entitlement_code IS NULL
                                    AND medicare_status_code IN ('20', '21')))
            THEN 'Yes' ELSE 'No' END AS originally_disabled,
       CASE WHEN long_term_institutional_flag = 1 OR status = 'Institutional' THEN 'Yes' ELSE 'No' END
         AS institutional_status,
       institutional_snp_flag,
       status_default AS enrollment_status_default,
       dual_status_code IS NULL AS medicaid_dual_status_default,
       (original_reason_entitlement_code = '2'
        OR (original_reason_entitlement_code IS NULL
            AND (medicare_status_code = '31' OR medicare_status_code IS NULL))) AS orec_default,
       coalesce(long_term_institutional_flag IS NULL AND status <> 'Institutional', false)
         AS institutional_status_default
FROM banded
),
coef AS (
  SELECT *, CAST(coefficient AS DECIMAL(28, 6)) AS coef
  FROM hcc_coefficients WHERE factor_set = 'demographic'
),
matched AS (
  SELECT s.*, c.model_version, c.factor_type, c.coef AS coefficient,
         CASE WHEN c.plan_segment = 'C-SNP' THEN 'SNPNE'
              WHEN c.enrollment_status = 'New' THEN 'E'
              WHEN c.institutional_status = 'Yes' THEN 'INS'
              ELSE 'C' || CASE WHEN c.medicaid_status = 'No' THEN 'N'
                               WHEN c.dual_status = 'Full' THEN 'F'
                               WHEN c.dual_status = 'Partial' THEN 'P' END
                       || CASE WHEN c.orec = 'Aged' THEN 'A' WHEN c.orec = 'Disabled' THEN 'D' END
         END AS risk_model_code
  FROM seg s JOIN coef c ON (
       (s.enrollment_status = 'New' AND coalesce(s.institutional_snp_flag, 0) <> 1
        AND c.plan_segment IS NULL AND c.enrollment_status = 'New'
        AND c.gender = s.gender AND c.age_group = s.age_group AND c.medicaid_status = s.medicaid_status
        AND c.orec = CASE WHEN s.originally_disabled = 'Yes' THEN 'Disabled' ELSE 'Aged' END)
    OR (s.enrollment_status = 'New' AND s.institutional_snp_flag = 1 AND c.plan_segment = 'C-SNP'
        AND c.gender = s.gender AND c.age_group = s.age_group AND c.medicaid_status = s.medicaid_status
        AND c.orec = CASE WHEN s.originally_disabled = 'Yes' THEN 'Disabled' ELSE 'Aged' END)
    OR (s.enrollment_status = 'Continuing' AND c.plan_segment IS NULL
        AND c.enrollment_status = s.enrollment_status AND c.gender = s.gender
        AND c.age_group = s.age_group AND c.medicaid_status = s.medicaid_status
        AND c.dual_status = s.dual_status AND c.orec = s.orec
        AND c.institutional_status = s.institutional_status)
    OR (s.enrollment_status = 'Institutional' AND c.plan_segment IS NULL
        AND c.enrollment_status = s.enrollment_status AND c.gender = s.gender
        AND c.age_group = s.age_group))
)
SELECT person_id, payer, data_source, payment_year, collection_end_date, model_version,
       factor_type, coefficient, collection_start_date, enrollment_status, gender, age_group,
       medicaid_status, dual_status, orec, originally_disabled, institutional_status, risk_model_code
FROM matched
WHERE NOT (model_version = 'HCC-V24' AND payment_year >= 2026)
