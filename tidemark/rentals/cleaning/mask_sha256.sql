SELECT resident_id, first_name, last_name, email_address, phone_number FROM resident
