SELECT line_no, rating, ts, n_fields >= 3 AND rating IS NULL AS has_bad_number FROM parsed_ratings
