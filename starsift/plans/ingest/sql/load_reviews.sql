SELECT id, review, category, aspect, sentiment, n_fields FROM parsed_reviews
