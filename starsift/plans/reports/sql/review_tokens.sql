SELECT word, category, aspect, sentiment FROM delivered_words
