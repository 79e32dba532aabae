-- Air-source heat-pump COP per weather hour (sink 50 °C, grade 0.4).
SELECT station, weather_file, row_pos AS hour_idx, 'heatpump_air-profile' AS name,
       CASE WHEN temp_c IS NOT NULL AND temp_c <> 50 THEN 0.4 * (50 + 273.15) / ((50 + 273.15) - (temp_c + 273.15)) END AS cop
FROM weather_hours
