-- Raw brand spellings that differ only in outer white space or case.
WITH b AS (SELECT brand, lower(trim(brand)) AS normalized, count(*) AS events FROM wall_events WHERE brand IS NOT NULL GROUP BY brand),
     m AS (SELECT normalized FROM b GROUP BY normalized HAVING count(*) > 1)
SELECT b.normalized, b.brand, b.events FROM b JOIN m USING (normalized)
