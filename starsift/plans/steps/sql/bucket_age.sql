SELECT line_no, age, age_band FROM users LEFT JOIN age_bands ON age BETWEEN lowest AND highest
