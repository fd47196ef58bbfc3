-- uses: today_forecast_report
SELECT * FROM today_forecast_report
