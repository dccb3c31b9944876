SELECT *, min(loaded_at) OVER (PARTITION BY id) AS first_loaded_at
FROM tasks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1
