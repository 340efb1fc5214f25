SELECT line_no, regexp_replace(lower(review), '[^a-zÀ-ỹ\s\v]', ' ', 'g') AS review FROM reviews
