-- uses: current_conditions_report
SELECT refresh_id, summary, wind_label FROM current_conditions_report
