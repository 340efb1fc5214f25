SELECT line_no, raw_line FROM rating_lines WHERE len(string_split(raw_line, ', ')) >= 3
