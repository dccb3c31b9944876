-- One row per interaction row and distinct trimmed piece of its list, even an empty one.
SELECT *, unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(customer_ids, ',')])) AS leadid
FROM interactions
WHERE customer_ids <> ''
