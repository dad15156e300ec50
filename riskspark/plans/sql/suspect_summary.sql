WITH l AS (
{{suspect_list}}

),
g AS (SELECT person_id, payer, data_source, count(*) AS suspecting_gaps FROM l GROUP BY ALL),
p AS (SELECT person_id, data_source, any_value(sex) AS sex, any_value(birth_date) AS birth_date
      FROM patient WHERE death_date IS NULL GROUP BY person_id, data_source)
SELECT g.person_id, g.payer, g.data_source, p.sex AS patient_sex, p.birth_date AS patient_birth_date,
       CAST(floor(datediff('day', p.birth_date, DATE '2025-12-31') * 24 / 8766) AS INTEGER) AS patient_age,
       g.suspecting_gaps
FROM g JOIN p ON p.person_id = g.person_id AND p.data_source = g.data_source
