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
p AS (SELECT *, (2 * n_th * (1000 - adj_th) + 1000) // 2000 AS p_th FROM n)
SELECT person_id, payer, data_source, factor_type, model_version, payment_year, collection_end_date,
       CAST(w_micro AS DECIMAL(28, 0)) / 1000000 AS weighted_risk_score,
       CAST(n_th AS DECIMAL(28, 0)) / 1000 AS normalized_risk_score,
       CAST(p_th AS DECIMAL(28, 0)) / 1000 AS payment_risk_score
FROM p
