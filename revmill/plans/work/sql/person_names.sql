SELECT id::DECIMAL(38,18) AS person, first_name || ' ' || last_name AS full_name FROM people
