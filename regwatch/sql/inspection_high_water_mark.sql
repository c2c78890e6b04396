SELECT MAX(activity_nr) AS top, COUNT(*) AS processed FROM inspection WHERE site_state = 'OR' AND open_date > DATE '2019-01-01'
