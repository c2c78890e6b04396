SELECT activity_nr, open_date, load_dt FROM inspection WHERE site_state = 'OR' AND open_date > DATE '2019-01-01'
