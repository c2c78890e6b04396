SELECT activity_nr, citation_id, standard, viol_type, current_penalty
FROM violation
WHERE activity_nr IN (SELECT activity_nr FROM inspection WHERE site_state = 'OR' AND open_date > DATE '2019-01-01')
