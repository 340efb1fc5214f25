SELECT line_no, id, category, aspect, sentiment FROM reviews WHERE sentiment = 'negative'
