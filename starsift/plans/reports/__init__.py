"""Standard reports: ratings by title, genre, gender and age, and review word frequencies."""
