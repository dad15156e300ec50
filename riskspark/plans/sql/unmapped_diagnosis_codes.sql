WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
cy AS (SELECT CAST(y AS INTEGER) AS collection_year FROM b, range(year(lo), year(hi) + 1) AS t(y)
       WHERE lo IS NOT NULL),
cpt0 AS (SELECT DISTINCT payment_year AS y, code FROM code_lists
         WHERE list_name = 'cpt_hcpcs' AND payment_year IS NOT NULL),
cpt AS (SELECT y, code FROM cpt0 UNION SELECT y + 1, code FROM cpt0 WHERE y = (SELECT max(y) FROM cpt0)),
l AS (SELECT *, coalesce(claim_end_date, claim_start_date) AS sd,
             CAST(year(coalesce(claim_end_date, claim_start_date)) AS INTEGER) AS yr
      FROM medical_claim),
lines AS (
  SELECT DISTINCT claim_id, claim_line_number, person_id, payer, data_source, yr FROM l
  WHERE yr IN (SELECT collection_year FROM cy)
    AND ((claim_type = 'professional'
          AND EXISTS (SELECT 1 FROM cpt WHERE cpt.y = l.yr AND cpt.code = l.hcpcs_code))
      OR (claim_type = 'institutional' AND substr(bill_type_code, 1, 2) IN ('11', '41'))
      OR (claim_type = 'institutional'
          AND substr(bill_type_code, 1, 2) IN ('12', '13', '43', '71', '73', '76', '77', '85')
          AND EXISTS (SELECT 1 FROM cpt WHERE cpt.y = l.yr AND cpt.code = l.hcpcs_code)))
),
d AS (
  SELECT DISTINCT lines.person_id, lines.payer, lines.data_source, lines.claim_id,
         lines.claim_line_number, c.normalized_code AS diagnosis_code, lines.yr + 1 AS payment_year
  FROM lines JOIN conditions c
    ON c.person_id = lines.person_id AND c.payer = lines.payer
   AND c.data_source = lines.data_source AND c.claim_id = lines.claim_id
  WHERE c.code_system = 'icd-10-cm' AND c.normalized_code IS NOT NULL
),
k0 AS (SELECT DISTINCT payment_year, diagnosis_code FROM icd_hcc_map),
k AS (SELECT * FROM k0 UNION
      SELECT payment_year + 1, diagnosis_code FROM k0
      WHERE payment_year = (SELECT max(payment_year) FROM k0))
SELECT CAST(payment_year AS INTEGER) AS payment_year, diagnosis_code, count(*) AS lines
FROM (SELECT DISTINCT payment_year, diagnosis_code, person_id, payer, data_source, claim_id,
             claim_line_number FROM d
      WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.payment_year = d.payment_year
                                          AND k.diagnosis_code = d.diagnosis_code))
GROUP BY payment_year, diagnosis_code
