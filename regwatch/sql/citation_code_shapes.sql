WITH src AS (
  SELECT standard, COUNT(*) AS n FROM violation GROUP BY standard
), s1 AS (
  SELECT *, CASE WHEN starts_with(standard, 'OAR ') THEN trim(regexp_extract(standard, '^OAR ([^(]*)', 1)) ELSE standard END AS s FROM src
), parts AS (
  SELECT *, regexp_matches(s, '^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$') AS fed,
         regexp_extract(s, '^(19\d\d)(\d{4})(?: ([A-Z])(.*?)(?: ([A-Za-z]+)(?: ([A-Za-z])(?: (\d+))?)?)?)?$', ['p', 'sec', 'let', 'num', 'rom', 'sl', 'sn']) AS g
  FROM s1
), keyed AS (
  SELECT *,
    CASE WHEN s IS NULL THEN NULL
         WHEN fed THEN g.p || '.' || regexp_replace(g.sec, '^0+(.)', '\1') ||
           CASE WHEN lower(g.let) <> '' THEN '(' || lower(g.let) || ')' ELSE '' END ||
           CASE WHEN trim(regexp_replace(g.num, '^0+(.)', '\1')) <> '' THEN '(' || trim(regexp_replace(g.num, '^0+(.)', '\1')) || ')' ELSE '' END ||
           CASE WHEN lower(g.rom) <> '' THEN '(' || lower(g.rom) || ')' ELSE '' END ||
           CASE WHEN g.sl <> '' THEN '(' || g.sl || ')' ELSE '' END ||
           CASE WHEN regexp_replace(g.sn, '^0+(.)', '\1') <> '' THEN '(' || regexp_replace(g.sn, '^0+(.)', '\1') || ')' ELSE '' END
         WHEN regexp_matches(s, '^19[0-9]{6}( |$)') THEN replace(s, ' ', '')
         ELSE s END AS standard_paragraph
  FROM parts
)
SELECT shape, SUM(n) AS rows, COUNT(standard) AS codes
FROM (
  SELECT standard, n,
    CASE WHEN standard IS NULL THEN 'null'
         WHEN starts_with(standard, 'OAR ') THEN 'state'
         WHEN fed THEN 'federal_' || CAST((g.p <> '')::INT + (g.sec <> '')::INT + (g.let <> '')::INT + (g.num <> '')::INT
                                          + (g.rom <> '')::INT + (g.sl <> '')::INT + (g.sn <> '')::INT AS VARCHAR)
         WHEN regexp_matches(s, '^19[0-9]{6}( |$)') THEN 'fallback'
         ELSE 'other' END AS shape
  FROM keyed
) t
GROUP BY shape
