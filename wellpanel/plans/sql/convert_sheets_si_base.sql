WITH units(precedence, old, new, factor) AS (
    VALUES (1, '(ft)', '(m)', 0.3048), (2, '(psi)', '(Pa)', 6894.76), (3, '(mD)', '(m²)', 9.869e-16),
           (4, '(L/hr)', '(m³/s)', 2.7778e-7), (5, '(mm/s)', '(m/s)', 0.001), (6, '(BOPD)', '(m³/s)', 1.84e-6),
           (7, '(MSCF/day)', '(m³/s)', 0.000327), (8, '(BWPD)', '(m³/s)', 1.84e-6), (9, '(BPD)', '(m³/s)', 1.84e-6),
           (10, '(scf/bbl)', '(m³/m³)', 0.1781), (11, '(bbl/day/psi)', '(m³/s/Pa)', 2.67e-10),
           (12, '(bbl/kW)', '(m³/kW)', 0.158987), (13, '(bbl/ft)', '(m³/m)', 0.158987 / 0.3048), (14, '(°C)', '(K)', 1),
           (15, '(%)', '(fraction)', 0.01), (16, '(Hz)', '(Hz)', 1), (17, '(A)', '(A)', 1), (18, '(bool)', '(bool)', 1)
)
SELECT upload_id, row_no, column_no, replace(header_text, old, new) AS si_header,
       as_number * factor + if(new = '(K)', 273.15, 0) AS si_value
FROM sheet_cells JOIN units ON contains(header_text, old)
QUALIFY precedence = min(precedence) OVER (PARTITION BY upload_id, column_no)
