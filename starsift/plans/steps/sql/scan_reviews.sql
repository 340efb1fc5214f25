SELECT id, review, category, aspect, sentiment FROM parsed_reviews
