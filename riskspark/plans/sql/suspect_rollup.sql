WITH l AS (
{{suspect_list}}

),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY person_id, payer, data_source, model_version, hcc_code
    ORDER BY suspect_date DESC NULLS LAST, hcc_description ASC NULLS LAST, reason ASC NULLS LAST,
             contributing_factor ASC NULLS LAST) AS rn
  FROM l
)
SELECT person_id, payer, data_source, model_version, hcc_code, hcc_description, reason,
       contributing_factor, suspect_date AS latest_suspect_date
FROM r WHERE rn = 1
