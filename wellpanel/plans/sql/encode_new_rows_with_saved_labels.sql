WITH cells AS (
    FROM (SELECT row_id, coalesce(ts < '2019-01-01', false) AS in_fit, coalesce(COLUMNS('_name|_type|shift'), 'nan')
          FROM reading_labels)
    UNPIVOT (label FOR category IN (COLUMNS('_name|_type|shift')))
), codes AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT category, label FROM cells WHERE in_fit)
), encoded AS (
    SELECT *, coalesce(code, (SELECT count(*) FROM codes k WHERE k.category = cells.category))::INT AS given
    FROM cells LEFT JOIN codes USING (category, label)
)
SELECT row_id, in_fit,
       max(given) FILTER (category = 'region_name') AS region_name_code,
       max(given) FILTER (category = 'field_name') AS field_name_code,
       max(given) FILTER (category = 'completion_type') AS completion_type_code,
       max(given) FILTER (category = 'lift_type') AS lift_type_code,
       max(given) FILTER (category = 'shift') AS shift_code,
       (count(*) - count(code))::INT AS n_unseen
FROM encoded
GROUP BY row_id, in_fit
