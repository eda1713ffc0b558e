WITH months AS (
    SELECT list_filter(generate_series(TIMESTAMP '2018-01-01', max(ts), INTERVAL 1 DAY), lambda d: d = last_day(d)) AS ends
    FROM well_readings
), steps AS (
    SELECT well_id, unnest(ends)::DATE AS month_end, generate_subscripts(ends, 1) - 1 AS i
    FROM (SELECT well_id, (FROM months) AS ends FROM (SELECT DISTINCT well_id FROM well_readings WHERE well_id IS NOT NULL))
), pressures AS (
    SELECT *, if(p0 IS NULL, NULL, greatest(p0 * exp(-decline_rate * i), 1000)) AS p, p * pwf_ratio AS pwf
    FROM steps LEFT JOIN complete_plans USING (well_id)
)
SELECT well_id, month_end, p AS reservoir_pressure_initial, pwf AS bottomhole_pressure_psi,
       if(p IS NULL, NULL,
          round_even(greatest(q0 * (p - pwf) / greatest(max(p) OVER well - max(pwf) OVER well, 1), 100), 0)) AS oil_rate_bopd,
       round_even(oil_rate_bopd * gor / 1000, 0) AS gas_rate_mscf_day,
       round_even(water_start + i * (water_end - water_start) / greatest(count(*) OVER well - 1, 1), 0) AS water_rate_bwpd
FROM pressures
WINDOW well AS (PARTITION BY well_id)
