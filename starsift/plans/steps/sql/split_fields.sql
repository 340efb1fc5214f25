SELECT line_no,
       if(len(parts) <= 4, parts, parts[:3] || [array_to_string(parts[4:], ', ')]) AS fields
FROM (SELECT line_no, string_split(raw_line, ', ') AS parts FROM rating_lines)
