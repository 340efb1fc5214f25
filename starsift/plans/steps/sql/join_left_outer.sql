SELECT t.word, line_no, s.word AS stopword
FROM stored_tokens t LEFT JOIN stopwords s ON s.word = t.word
