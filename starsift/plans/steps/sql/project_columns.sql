SELECT review, category, aspect, sentiment FROM reviews
