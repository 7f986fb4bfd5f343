SELECT * FROM new_mart WHERE date_update = DATE '2022-10-05'
