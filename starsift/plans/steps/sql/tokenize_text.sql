SELECT word, line_no FROM stored_tokens
