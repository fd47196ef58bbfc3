SELECT *, replace(date, '/', '-') AS iso_date FROM game_dates WHERE date != ''
