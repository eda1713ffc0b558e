SELECT row_id, well_id, ts, sum(coalesce(oil_rate_bopd, 0)) OVER well AS cum_oil,
       sum(coalesce(gas_rate_mscf_day, 0)) OVER well AS cum_gas, sum(coalesce(water_rate_bwpd, 0)) OVER well AS cum_water,
       if(oil_rate_bopd IS NULL, NULL, cum_oil) AS cum_oil_gaps, if(gas_rate_mscf_day IS NULL, NULL, cum_gas) AS cum_gas_gaps,
       if(water_rate_bwpd IS NULL, NULL, cum_water) AS cum_water_gaps
FROM finite_measures
WHERE well_id IS NOT NULL
WINDOW well AS (PARTITION BY well_id ORDER BY ts NULLS LAST, row_id)
