WITH narrative AS (
  SELECT activity_nr, citation_id,
         regexp_replace(COALESCE(string_agg(line_text, '' ORDER BY line_nr ASC NULLS LAST, line_text ASC), ''),
                        '[\r\n]', '', 'g') AS line_text
  FROM violation_gen_duty_std
  WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  GROUP BY activity_nr, citation_id
), folded AS (
  SELECT activity_nr, citation_id, regexp_replace(lower(line_text), '\s+', ' ', 'g') AS t FROM narrative
), hits AS (
  SELECT activity_nr, citation_id,
         CAST((length(t) - length(replace(t, 'feasible means of abatement', ''))) / length('feasible means of abatement') AS INTEGER) AS hits
  FROM folded WHERE contains(t, 'feasible means of abatement')
)
SELECT h.activity_nr, h.citation_id, h.hits,
       (SELECT MIN(v.standard) FROM violation v WHERE v.activity_nr = h.activity_nr AND v.citation_id = h.citation_id) AS standard
FROM hits h
