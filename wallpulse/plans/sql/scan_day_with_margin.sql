-- Lines filed for 2021-06-30 plus one hour on each side.
SELECT source_file, line_no, value FROM feed_lines
WHERE substr(source_file, 11, 10) = '2021/06/30' OR substr(source_file, 11, 13) IN ('2021/06/29/23', '2021/07/01/00')
