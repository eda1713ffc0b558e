WITH rates AS (
    SELECT row_id, oil_rate_bopd AS oil, gas_rate_mscf_day AS gas, water_rate_bwpd AS water FROM finite_measures
)
SELECT row_id,
       (COLUMNS('oil|gas|water') - min(COLUMNS('oil|gas|water')) OVER ())
           / coalesce(nullif(max(COLUMNS('oil|gas|water')) OVER () - min(COLUMNS('oil|gas|water')) OVER (), 0), 1) AS '\0_scaled',
       COLUMNS('oil|gas|water') AS '\0_restored'
FROM rates
