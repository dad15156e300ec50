WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
cy AS (SELECT CAST(y AS INTEGER) AS collection_year FROM b, range(year(lo), year(hi) + 1) AS t(y)
       WHERE lo IS NOT NULL),
cpt0 AS (SELECT DISTINCT payment_year AS y, code FROM code_lists
         WHERE list_name = 'cpt_hcpcs' AND payment_year IS NOT NULL),
cpt AS (SELECT y, code FROM cpt0 UNION SELECT y + 1, code FROM cpt0 WHERE y = (SELECT max(y) FROM cpt0)),
l AS (SELECT *, coalesce(claim_end_date, claim_start_date) AS sd,
             CAST(year(coalesce(claim_end_date, claim_start_date)) AS INTEGER) AS yr
      FROM medical_claim)
SELECT DISTINCT claim_id, claim_line_number, person_id, payer, data_source, claim_type,
       sd AS service_date, yr AS collection_year
FROM l
WHERE yr IN (SELECT collection_year FROM cy)
  AND ((claim_type = 'professional'
        AND EXISTS (SELECT 1 FROM cpt WHERE cpt.y = l.yr AND cpt.code = l.hcpcs_code))
    OR (claim_type = 'institutional' AND substr(bill_type_code, 1, 2) IN ('11', '41'))
    OR (claim_type = 'institutional'
        AND substr(bill_type_code, 1, 2) IN ('12', '13', '43', '71', '73', '76', '77', '85')
        AND EXISTS (SELECT 1 FROM cpt WHERE cpt.y = l.yr AND cpt.code = l.hcpcs_code)))
