-- Non-blank line texts occurring more than once.
SELECT value, count(*) AS copies, count(DISTINCT source_file) AS files
FROM feed_lines WHERE NOT regexp_full_match(value, '\s*') GROUP BY value HAVING count(*) > 1
