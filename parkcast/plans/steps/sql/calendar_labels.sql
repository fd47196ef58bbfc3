SELECT game_id, month(date)::INT AS month_number, monthname(date) AS month,
       strftime(date, '%Y-%m-%d') AS iso_date
FROM gamestats
