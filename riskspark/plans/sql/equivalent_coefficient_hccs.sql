WITH ch AS (
{{coefficient_hierarchy}}
)
SELECT model_version, hcc_hierarchy_group, risk_model_code, coefficient, hcc_code,
       hcc_hierarchy_group_rank
FROM ch c
WHERE EXISTS (SELECT 1 FROM ch o WHERE o.model_version IS NOT DISTINCT FROM c.model_version
                AND o.hcc_hierarchy_group IS NOT DISTINCT FROM c.hcc_hierarchy_group
                AND o.risk_model_code IS NOT DISTINCT FROM c.risk_model_code
                AND o.coefficient IS NOT DISTINCT FROM c.coefficient
                AND o.hcc_code IS DISTINCT FROM c.hcc_code)
