-- Every line below data-json/2021/06/30/.
SELECT source_file, line_no, value FROM feed_lines WHERE starts_with(source_file, 'data-json/2021/06/30/')
