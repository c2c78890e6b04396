WITH k AS (
  SELECT DISTINCT summary_nr, fatality, CAST(year(event_date) AS INTEGER) AS year, upper(trim(kw)) AS keyword
  FROM (SELECT *, unnest(string_split(event_keyword, ',')) AS kw FROM accident WHERE event_keyword IS NOT NULL)
)
SELECT keyword, year, COUNT(DISTINCT summary_nr) AS accidents,
       COUNT(DISTINCT summary_nr) FILTER (WHERE fatality = 'X') AS fatal
FROM k WHERE keyword <> ''
GROUP BY keyword, year
