WITH raw AS (
{{raw_risk_scores}}
),
rates(model_version, payment_year, nf_th, adj_th, blend_hu) AS (
  VALUES ('HCC-V24', 2018, 1015, 59, 100), ('HCC-V24', 2019, 1038, 59, 100),
         ('HCC-V24', 2020, 1069, 59, 100), ('HCC-V24', 2021, 1097, 59, 100),
         ('HCC-V24', 2022, 1118, 59, 100), ('HCC-V24', 2023, 1127, 59, 100),
         ('HCC-V24', 2024, 1146, 59, 67), ('HCC-V24', 2025, 1153, 59, 33),
         ('HCC-V28', 2024, 1015, 59, 33), ('HCC-V28', 2025, 1045, 59, 67),
         ('HCC-V28', 2026, 1067, 59, 100), ('HCC-V28', 2027, 1079, 59, 100)
),
w AS (
  SELECT r.*, q.nf_th, q.adj_th,
         -- weighted score in millionths: raw (millionths) x blend weight (hundredths) / 100
         CAST(r.raw_risk_score * 1000000 AS HUGEINT) * q.blend_hu // 100 AS w_micro
  FROM raw r JOIN rates q ON q.model_version = r.model_version AND q.payment_year = r.payment_year
),
n AS (SELECT *, (2 * w_micro + nf_th) // (2 * nf_th) AS n_th FROM w),
p AS (SELECT *, (2 * n_th * (1000 - adj_th) + 1000) // 2000 AS p_th FROM n),
mm AS (
  SELECT person_id, payer, data_source, TRY_CAST(substr(year_month, 1, 4) AS INTEGER) AS year,
         count(DISTINCT year_month) AS member_months
  FROM member_month GROUP BY ALL
),
by_type AS (
  SELECT person_id, payer, data_source, factor_type, payment_year, collection_end_date,
         max(CASE WHEN model_version = 'HCC-V24' THEN w_micro END) AS v24_micro,
         max(CASE WHEN model_version = 'HCC-V28' THEN w_micro END) AS v28_micro,
         sum(w_micro) AS blended_micro, sum(n_th) AS normalized_th, sum(p_th) AS payment_th
  FROM p GROUP BY ALL
),
rounded AS (
  -- every score rounded half-up to thousandths (values are not negative)
  SELECT b.person_id, b.payer, b.data_source, b.factor_type, b.payment_year, b.collection_end_date,
         (2 * b.v24_micro + 1000) // 2000 AS v24_th, (2 * b.v28_micro + 1000) // 2000 AS v28_th,
         (2 * b.blended_micro + 1000) // 2000 AS blended_th, b.normalized_th, b.payment_th,
         b.payment_th * mm.member_months AS weighted_th, mm.member_months
  FROM by_type b LEFT JOIN mm ON mm.person_id = b.person_id AND mm.payer = b.payer
   AND mm.data_source = b.data_source AND mm.year = b.payment_year
),
monthly AS (
  SELECT person_id, payer, data_source, payment_year, collection_end_date,
         sum(v24_th) AS v24_th, sum(v28_th) AS v28_th, sum(blended_th) AS blended_th,
         sum(normalized_th) AS normalized_th, sum(payment_th) AS payment_th,
         sum(weighted_th) AS weighted_th, max(member_months) AS member_months
  FROM rounded GROUP BY ALL
),
latest AS (
  SELECT *, max(collection_end_date) OVER (PARTITION BY person_id, payer, data_source) AS last_cutoff
  FROM monthly WHERE payment_year = 2026
),
scored AS (SELECT person_id, payer, data_source, payment_year, collection_end_date
           FROM latest WHERE collection_end_date = last_cutoff),
hier AS (
{{hierarchical_hccs}}
),
held AS (
  SELECT DISTINCT h.model_version, h.hcc_code, h.person_id, h.payer, h.data_source
  FROM hier h JOIN scored s ON s.person_id = h.person_id AND s.payer = h.payer
   AND s.data_source = h.data_source AND s.collection_end_date = h.collection_end_date
)
SELECT model_version, hcc_code, 2026 AS payment_year, count(*) AS members,
       count(*) / (SELECT count(*) FROM scored) AS share
FROM held GROUP BY model_version, hcc_code
