SELECT summary_nr,
       regexp_replace(COALESCE(string_agg(abstract_text, '' ORDER BY line_nr ASC NULLS LAST, abstract_text ASC), ''),
                      '[\r\n]', '', 'g') AS abstract,
       COUNT(*) AS lines
FROM accident_abstract
WHERE summary_nr IS NOT NULL
GROUP BY summary_nr
