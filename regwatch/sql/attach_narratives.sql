WITH narrative AS (
  SELECT activity_nr, citation_id,
         regexp_replace(COALESCE(string_agg(line_text, '' ORDER BY line_nr ASC NULLS LAST, line_text ASC), ''),
                        '[\r\n]', '', 'g') AS line_text
  FROM violation_gen_duty_std
  WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
  GROUP BY activity_nr, citation_id
)
SELECT v.activity_nr, v.citation_id, v.standard, n.line_text
FROM violation v
LEFT JOIN narrative n ON n.activity_nr = v.activity_nr AND n.citation_id = v.citation_id
