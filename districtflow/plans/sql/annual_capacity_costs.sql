-- Annualised capacity and storage capacity cost per site, scenario and component (WACC 4 %).
WITH p AS (
  SELECT site, scenario, name,
         arg_max_null(var_value, row_id) FILTER (WHERE var_name = 'lifetime') AS lifetime,
         arg_max_null(var_value, row_id) FILTER (WHERE var_name = 'capacity_cost_overnight') AS capex,
         arg_max_null(var_value, row_id) FILTER (WHERE var_name = 'fixom_cost') AS fixom,
         arg_max_null(var_value, row_id) FILTER (WHERE var_name = 'storage_capacity_cost_overnight') AS s_capex,
         arg_max_null(var_value, row_id) FILTER (WHERE var_name = 'storage_fixom_cost') AS s_fixom
  FROM cost_params WHERE scenario <> 'ALL' AND name IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, CAST(trunc(lifetime) AS BIGINT) AS n FROM p WHERE lifetime IS NOT NULL
)
SELECT site, scenario, name,
       CASE WHEN n >= 1 THEN capex * 0.04 * pow(1.04, n) / (pow(1.04, n) - 1) + fixom END AS capacity_cost,
       CASE WHEN n >= 1 THEN s_capex * 0.04 * pow(1.04, n) / (pow(1.04, n) - 1) + s_fixom END AS storage_capacity_cost
FROM n
