WITH units(precedence, old, new, factor) AS (
    VALUES (1, '(ft)', '(m)', 0.3048), (2, '(psi)', '(Pa)', 6894.76), (3, '(mD)', '(m²)', 9.86923e-16),
           (4, '(BOPD)', '(m³/day)', 0.158987), (5, '(MSCF/day)', '(m³/day)', 28.3168), (6, '(BWPD)', '(m³/day)', 0.158987),
           (7, '(bbl/day/psi)', '(m³/day/Pa)', 0.158987 / 6894.76), (8, '(bbl/kW)', '(m³/kW)', 0.158987),
           (9, '(bbl/ft)', '(m³/m)', 0.158987 / 0.3048), (10, '(scf/bbl)', '(m³/m³)', 0.1781076), (11, '(mm/s)', '(mm/s)', 1),
           (12, '(L/hr)', '(m³/s)', 2.77778e-7), (13, '(%)', '(fraction)', 0.01), (14, '(°C)', '(°C)', 1),
           (15, '(Hz)', '(Hz)', 1), (16, '(A)', '(A)', 1)
)
SELECT upload_id, row_no, column_no, replace(header_text, old, new) AS si_header, as_number * factor AS si_value
FROM sheet_cells JOIN units ON contains(header_text, old)
QUALIFY precedence = min(precedence) OVER (PARTITION BY upload_id, column_no)
