WITH b AS (SELECT min(claim_end_date) AS lo, max(claim_end_date) AS hi FROM medical_claim),
m AS (
  SELECT CAST(unnest(generate_series(CAST(make_date(year(lo), 1, 1) AS TIMESTAMP),
                                     CAST(date_trunc('month', hi) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS m
  FROM b WHERE lo IS NOT NULL
)
SELECT CAST(year(m) + 1 AS INTEGER) AS payment_year,
       CAST(year(m) AS INTEGER) AS collection_year,
       make_date(year(m), 1, 1) AS collection_start_date,
       CAST(last_day(m) AS DATE) AS collection_end_date
FROM m
