SELECT * FROM backdated_rows
