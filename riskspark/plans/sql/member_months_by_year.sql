SELECT person_id, payer, data_source, TRY_CAST(substr(year_month, 1, 4) AS INTEGER) AS year,
       count(DISTINCT year_month) AS member_months
FROM member_month
GROUP BY person_id, payer, data_source, TRY_CAST(substr(year_month, 1, 4) AS INTEGER)
