WITH d AS (
  SELECT DISTINCT * FROM violation_event WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
), r AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id ORDER BY hist_date ASC, load_dt DESC NULLS LAST, hist_penalty DESC NULLS LAST) AS rf,
    ROW_NUMBER() OVER (PARTITION BY activity_nr, citation_id ORDER BY hist_date DESC, load_dt DESC NULLS LAST, hist_penalty DESC NULLS LAST, pen_type DESC NULLS LAST) AS rl,
    COUNT(*) OVER (PARTITION BY activity_nr, citation_id) AS events
  FROM d
)
SELECT f.activity_nr, f.citation_id, f.events, f.hist_penalty AS first_penalty, l.hist_penalty AS last_penalty,
       l.pen_type AS last_type, l.hist_date AS last_date
FROM r f JOIN r l ON f.activity_nr = l.activity_nr AND f.citation_id = l.citation_id AND l.rl = 1
WHERE f.rf = 1
