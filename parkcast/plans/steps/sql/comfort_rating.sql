-- uses: current_conditions_report
SELECT refresh_id, temperature_f, humidity_percent, rain_chance_percent, comfort
FROM current_conditions_report
