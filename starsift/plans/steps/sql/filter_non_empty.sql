SELECT line_no, review FROM reviews WHERE review <> ''
