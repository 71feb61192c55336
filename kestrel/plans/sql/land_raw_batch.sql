-- The raw zone read back: exactly the landed application rows.
SELECT name, email, date_of_birth, mobile_no, filename, run_id FROM applications
