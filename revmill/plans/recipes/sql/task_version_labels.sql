SELECT id, updated_at, try_cast(project AS JSON) ->> '$.id' AS project_id,
       try_cast(task_list AS JSON) ->> '$.name' AS list_name,
       try_cast(stage AS JSON) ->> '$.name' AS stage_name,
       if(written % 1 = 0, try_cast(written AS BIGINT), NULL) AS creator_id
FROM (SELECT *, try_cast(try_cast(creator AS JSON) ->> '$.id' AS DECIMAL(38,18)) AS written FROM tasks)
