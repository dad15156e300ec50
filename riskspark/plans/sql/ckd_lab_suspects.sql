WITH hist AS (
{{hcc_coding_history}}
),
egfr AS (
{{clean_egfr_results}}
),
dated AS (SELECT * FROM egfr WHERE result_date IS NOT NULL),
newest AS (SELECT person_id, data_source, max(result_date) AS newest FROM dated GROUP BY ALL),
anchor AS (
  SELECT d.person_id, d.data_source, max(d.result_date) AS anchor
  FROM dated d JOIN newest n ON n.person_id = d.person_id AND n.data_source = d.data_source
  WHERE d.result_date <= n.newest - INTERVAL 90 DAY
  GROUP BY ALL
),
best AS (
  SELECT d.person_id, d.data_source,
         max_by(struct_pack(v := d.result_value, d := d.result_date, c := d.code),
                struct_pack(v := d.result_value, d := d.result_date, c := d.code)) AS b
  FROM dated d JOIN anchor a ON a.person_id = d.person_id AND a.data_source = d.data_source
  WHERE d.result_date >= a.anchor
  GROUP BY ALL
),
banded AS (
  SELECT person_id, data_source, b.v AS v, b.d AS d, b.c AS c,
         CASE WHEN b.v BETWEEN 0 AND 14 THEN '326' WHEN b.v BETWEEN 15 AND 29 THEN '327'
              WHEN b.v BETWEEN 30 AND 44 THEN '328' WHEN b.v BETWEEN 45 AND 59 THEN '329' END AS hcc
  FROM best
),
descr AS (SELECT DISTINCT hcc_code, hcc_description FROM hcc_catalog
          WHERE model_version = 'HCC-V28' AND hcc_description IS NOT NULL)
SELECT DISTINCT x.person_id, 'clinical source' AS payer, x.data_source, 'HCC-V28' AS model_version,
       x.hcc AS hcc_code, descr.hcc_description, 'Lab result suspect' AS reason,
       'eGFR (' || x.c || ') result ' || CAST(CAST(x.v AS DECIMAL(28, 6)) AS VARCHAR) || ' on '
         || strftime(x.d, '%Y-%m-%d') AS contributing_factor,
       x.d AS suspect_date, h.current_year_billed
FROM banded x
JOIN descr ON descr.hcc_code = x.hcc
LEFT JOIN hist h ON h.person_id = x.person_id AND h.payer = 'clinical source'
 AND h.data_source = x.data_source AND h.model_version = 'HCC-V28' AND h.hcc_code = x.hcc
