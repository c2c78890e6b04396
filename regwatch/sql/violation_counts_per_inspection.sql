SELECT i.activity_nr, i.open_date, COALESCE(c.n, 0) AS violations
FROM inspection i
LEFT JOIN (SELECT activity_nr, COUNT(citation_id) AS n FROM violation GROUP BY activity_nr) c
  ON c.activity_nr = i.activity_nr
WHERE i.site_state = 'OR' AND i.open_date > DATE '2019-01-01'
