WITH versions AS (
         SELECT DISTINCT ON (id, updated_at) id, updated_at, try_cast(stage AS JSON) ->> '$.name' AS stage_name
         FROM tasks ORDER BY loaded_at DESC),
     moves AS (
         SELECT * FROM versions
         WINDOW history AS (PARTITION BY id ORDER BY updated_at)
         QUALIFY row_number() OVER history = 1 OR stage_name IS DISTINCT FROM lag(stage_name) OVER history)
SELECT id AS task_id, (row_number() OVER history)::INTEGER AS period_number, stage_name,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY id ORDER BY updated_at)
