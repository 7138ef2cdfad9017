TIMESTAMP '2024-01-31 12:00:00'
