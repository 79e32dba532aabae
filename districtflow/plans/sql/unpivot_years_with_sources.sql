-- Year columns melted together with their source columns.
SELECT sheet_row, technology, var_name, unit, 2025 AS scenario, y2025 AS value, source_2025 AS source FROM tech_sheet
UNION ALL SELECT sheet_row, technology, var_name, unit, 2035, y2035, source_2035 FROM tech_sheet
UNION ALL SELECT sheet_row, technology, var_name, unit, 2050, y2050, source_2050 FROM tech_sheet
