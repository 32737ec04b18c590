SELECT row_seq AS festival_seq, $text(festival_id) AS festival_id,
       $text(festival_name) AS festival_name, $day(start_date) AS start_date,
       $day(end_date) AS end_date
FROM raw_festivals
