-- Wind speed at 60 m and at a 40 m hub from the 10 m measurement.
SELECT station, weather_file, row_pos AS hour_idx,
       wind_ms * ln(60 / 0.03) / ln(10 / 0.03) AS v60_ms,
       wind_ms * ln(60 / 0.03) / ln(10 / 0.03) * ln((40 - 16.57) / 0.091) / ln((60 - 16.57) / 0.091) AS hub_ms
FROM weather_hours
