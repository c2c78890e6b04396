SELECT activity_nr, citation_id,
       regexp_replace(COALESCE(string_agg(line_text, '' ORDER BY line_nr ASC NULLS LAST, line_text ASC), ''),
                      '[\r\n]', '', 'g') AS line_text,
       COUNT(*) AS lines
FROM violation_gen_duty_std
WHERE activity_nr IS NOT NULL AND citation_id IS NOT NULL
GROUP BY activity_nr, citation_id
