-- Every line of every feed file.
SELECT source_file, line_no, value FROM feed_lines
