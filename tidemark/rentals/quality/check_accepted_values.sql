SELECT * EXCLUDE (token) FROM report WHERE check_type = 'accepted_values'
