-- The 2021-06-30 feed folder and its two margin hours, unioned.
SELECT source_file, line_no, value FROM feed_lines WHERE starts_with(source_file, 'data-json/2021/06/30/')
UNION ALL SELECT source_file, line_no, value FROM feed_lines WHERE starts_with(source_file, 'data-json/2021/06/29/23/')
UNION ALL SELECT source_file, line_no, value FROM feed_lines WHERE starts_with(source_file, 'data-json/2021/07/01/00/')
