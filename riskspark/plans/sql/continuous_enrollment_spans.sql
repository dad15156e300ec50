WITH spans AS (
  SELECT DISTINCT person_id, payer, data_source, enrollment_start_date AS s,
         coalesce(enrollment_end_date, DATE '9999-12-31') AS e
  FROM eligibility
  WHERE (lower(payer_type) = 'medicare' OR payer_type IS NULL)
    AND (enrollment_end_date IS NULL OR enrollment_end_date >= enrollment_start_date)
),
marked AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY person_id, payer, data_source ORDER BY s, e
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR s > max(e) OVER (PARTITION BY person_id, payer, data_source ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 1 DAY
                 THEN 1 ELSE 0 END AS brk
  FROM spans
),
islands AS (
  SELECT *, sum(brk) OVER (PARTITION BY person_id, payer, data_source ORDER BY s, e
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM marked
)
SELECT person_id, payer, data_source, min(s) AS span_start_date,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS span_end_date,
       count(*) AS span_count
FROM islands GROUP BY person_id, payer, data_source, island
