WITH flat AS (
  SELECT DISTINCT model_version, hcc_code, h.hcc_hierarchy_group, h.hcc_hierarchy_group_rank
  FROM (SELECT DISTINCT ON (model_version, hcc_code) model_version, hcc_code, hierarchy
        FROM hcc_catalog), unnest(hierarchy) AS t(h)
),
d AS (
  SELECT model_version, hcc_code, CAST(coefficient AS DECIMAL(28, 6)) AS coefficient,
         CASE WHEN institutional_status = 'Yes' THEN 'INS'
              ELSE 'C' || CASE WHEN medicaid_status = 'No' THEN 'N' WHEN dual_status = 'Full' THEN 'F'
                               WHEN dual_status = 'Partial' THEN 'P' END
                       || CASE WHEN orec = 'Aged' THEN 'A' WHEN orec = 'Disabled' THEN 'D' END
         END AS risk_model_code
  FROM hcc_coefficients WHERE factor_set = 'disease'
)
SELECT DISTINCT d.model_version, d.hcc_code, d.risk_model_code, d.coefficient,
       coalesce(f.hcc_hierarchy_group, 'no hierarchy') AS hcc_hierarchy_group,
       coalesce(f.hcc_hierarchy_group_rank, 1) AS hcc_hierarchy_group_rank
FROM d LEFT JOIN flat f ON f.model_version = d.model_version AND f.hcc_code = d.hcc_code
