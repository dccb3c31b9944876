SELECT *, try_cast(project AS JSON) ->> '$.id' AS project_id,
       try_cast(task_list AS JSON) ->> '$.name' AS list_name,
       try_cast(stage AS JSON) ->> '$.name' AS stage_name,
       try_cast(assigned AS JSON) ->> '$[*]' AS team,
       (60 * round(ifnull(estimated_hours, 0)) + round(ifnull(estimated_mins, 0)))::BIGINT AS estimate
FROM tasks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1
