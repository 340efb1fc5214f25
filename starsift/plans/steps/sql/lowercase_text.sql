SELECT line_no, lower(review) AS review FROM reviews
