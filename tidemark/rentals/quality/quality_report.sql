SELECT * EXCLUDE (token) FROM report
