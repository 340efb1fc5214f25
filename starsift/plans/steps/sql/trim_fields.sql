SELECT line_no, f AS fields FROM comma_fields WHERE source = 'rating'
