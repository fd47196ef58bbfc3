-- uses: weather_enrich
SELECT site_id, date, snowfall_sum, snowfall_sum_inches FROM weather_enrich
