WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
periods AS (
  SELECT CAST(year(m) + 1 AS INTEGER) AS payment_year, CAST(year(m) AS INTEGER) AS collection_year,
         make_date(year(m), 1, 1) AS collection_start_date, CAST(last_day(m) AS DATE) AS collection_end_date
  FROM (SELECT CAST(unnest(generate_series(CAST(make_date(year(lo), 1, 1) AS TIMESTAMP),
                                           CAST(date_trunc('month', hi) AS TIMESTAMP),
                                           INTERVAL 1 MONTH)) AS DATE) AS m
        FROM b WHERE lo IS NOT NULL)
),
cpt0 AS (SELECT DISTINCT payment_year AS y, code FROM code_lists
         WHERE list_name = 'cpt_hcpcs' AND payment_year IS NOT NULL),
cpt AS (SELECT y, code FROM cpt0 UNION SELECT y + 1, code FROM cpt0 WHERE y = (SELECT max(y) FROM cpt0)),
l AS (SELECT *, coalesce(claim_end_date, claim_start_date) AS sd,
             CAST(year(coalesce(claim_end_date, claim_start_date)) AS INTEGER) AS yr
      FROM medical_claim),
lines AS (
  SELECT DISTINCT claim_id, claim_line_number, person_id, payer, data_source, sd, yr FROM l
  WHERE yr IN (SELECT collection_year FROM periods)
    AND ((claim_type = 'professional'
          AND EXISTS (SELECT 1 FROM cpt WHERE cpt.y = l.yr AND cpt.code = l.hcpcs_code))
      OR (claim_type = 'institutional' AND substr(bill_type_code, 1, 2) IN ('11', '41'))
      OR (claim_type = 'institutional'
          AND substr(bill_type_code, 1, 2) IN ('12', '13', '43', '71', '73', '76', '77', '85')
          AND EXISTS (SELECT 1 FROM cpt WHERE cpt.y = l.yr AND cpt.code = l.hcpcs_code)))
),
d AS (
  SELECT DISTINCT lines.person_id, lines.payer, lines.data_source, lines.claim_id,
         lines.claim_line_number, c.normalized_code AS diagnosis_code, lines.sd AS service_date,
         lines.yr AS collection_year
  FROM lines JOIN conditions c
    ON c.person_id = lines.person_id AND c.payer = lines.payer
   AND c.data_source = lines.data_source AND c.claim_id = lines.claim_id
  WHERE c.code_system = 'icd-10-cm' AND c.normalized_code IS NOT NULL
)
SELECT d.person_id, d.payer, d.data_source, d.claim_id, d.claim_line_number, d.diagnosis_code,
       d.service_date, p.payment_year, p.collection_start_date, p.collection_end_date
FROM d JOIN periods p ON p.collection_year = d.collection_year
 AND p.collection_end_date >= d.service_date
