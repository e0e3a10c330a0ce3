SELECT lease_id, lease_start_date, lease_end_date, lease_term_months FROM lease
