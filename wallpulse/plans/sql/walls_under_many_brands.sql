-- Wall ids seen under more than one brand.
WITH p AS (SELECT wall_id, brand, count(*) AS n FROM wall_events WHERE wall_id IS NOT NULL AND brand IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY wall_id ORDER BY n DESC, brand ASC) AS rk FROM p)
SELECT wall_id, count(*) AS brands, CAST(sum(n) AS BIGINT) AS events, max(CASE WHEN rk = 1 THEN brand END) AS main_brand
FROM r GROUP BY wall_id HAVING count(*) > 1
