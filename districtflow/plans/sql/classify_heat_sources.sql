-- Temperature level of each waste-heat source.
SELECT source_id, site, temp_range,
       CASE WHEN temp_range IN ('>=110 °C', '90 - 110 °C') THEN 'HT' WHEN temp_range = '60 - 90 °C' THEN 'MT' ELSE 'NT' END AS level
FROM heat_sources
