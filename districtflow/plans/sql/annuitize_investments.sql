-- Annuity (wacc 0.04, no cost decrease, unit lifetime = lifetime) of each latest overnight investment.
WITH latest AS (
  SELECT site, scenario, name, var_name, arg_max_null(var_value, row_id) AS v
  FROM cost_params
  WHERE scenario <> 'ALL' AND name IS NOT NULL
    AND var_name IN ('lifetime', 'capacity_cost_overnight', 'storage_capacity_cost_overnight')
  GROUP BY ALL
), comp AS (
  SELECT site, scenario, name, CAST(trunc(max(v) FILTER (WHERE var_name = 'lifetime')) AS INTEGER) AS lifetime
  FROM latest GROUP BY ALL
), kinds AS (
  SELECT site, scenario, name, CASE var_name WHEN 'capacity_cost_overnight' THEN '' ELSE 'storage_' END AS kind,
         v AS capex
  FROM latest WHERE var_name <> 'lifetime'
), flagged AS (
  SELECT k.site, k.scenario, k.name, k.kind, k.capex, c.lifetime,
         coalesce(c.lifetime >= 1, false) AND k.capex IS NOT NULL AS valid
  FROM kinds k JOIN comp c USING (site, scenario, name)
)
SELECT site, scenario, name, kind, capex, lifetime,
       CASE WHEN valid THEN capex * 0.04 * pow(1.04, lifetime) / (pow(1.04, lifetime) - 1)
                            * (1 - pow(1 / 1.04, lifetime)) / (1 - pow(1 / 1.04, lifetime)) END AS annuity,
       valid
FROM flagged
