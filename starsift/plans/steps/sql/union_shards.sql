SELECT raw_line FROM rating_lines
