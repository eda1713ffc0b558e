WITH steps AS (
    SELECT row_id, well_id, ts, row_number() OVER (PARTITION BY well_id ORDER BY row_id) - 1 AS i FROM well_readings
), pressures AS (
    SELECT *, if(p0 IS NULL, NULL, greatest(p0 * exp(-decline_rate * i), 1000)) AS p, p * pwf_ratio AS pwf
    FROM steps LEFT JOIN complete_plans USING (well_id)
)
SELECT row_id, well_id, ts, p AS reservoir_pressure_initial, pwf AS bottomhole_pressure_psi,
       if(p IS NULL, NULL,
          round_even(greatest(q0 * (p - pwf) / greatest(max(p) OVER well - max(pwf) OVER well, 1), 100), 0)) AS oil_rate_bopd,
       round_even(oil_rate_bopd * gor / 1000, 0) AS gas_rate_mscf_day,
       round_even(water_start + i * (water_end - water_start) / greatest(count(*) OVER well - 1, 1), 0) AS water_rate_bwpd
FROM pressures
WINDOW well AS (PARTITION BY well_id)
