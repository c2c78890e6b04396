WITH s AS (
  SELECT activity_nr, load_dt FROM inspection
  WHERE site_state = 'OR' AND open_date > DATE '2019-01-01' AND load_dt IS NOT NULL
), late AS (
  SELECT DISTINCT a.activity_nr FROM s a WHERE EXISTS (SELECT 1 FROM s b WHERE b.activity_nr > a.activity_nr AND b.load_dt < a.load_dt)
), first AS (
  SELECT activity_nr, MIN(load_dt) AS first_load FROM s WHERE activity_nr IN (SELECT activity_nr FROM late) GROUP BY activity_nr
)
SELECT f.activity_nr, f.first_load, (SELECT MAX(b.activity_nr) FROM s b WHERE b.load_dt < f.first_load) AS ahead_top
FROM first f
