-- uses: current_tasks, person_names
SELECT id AS task_id, ticket AS ticket_number, project_id, list_name, stage_name, title,
       (SELECT full_name FROM person_names
        WHERE person = try_cast(try_cast(task.creator AS JSON) ->> '$.id' AS DECIMAL(38,18))) AS creator,
       (SELECT string_agg(full_name, ', ' ORDER BY slot)
        FROM (SELECT unnest(team) AS member, generate_subscripts(team, 1) AS slot)
        JOIN person_names ON person = try_cast(member AS DECIMAL(38,18))) AS assigned_users,
       comment_count, percent_progress, parent_id AS parent_task, sub_tasks, created_at, start_date,
       updated_at,
       description.replace('&lt;', '<').replace('&gt;', '>').regexp_replace('(?s)<.*?>', '', 'g')[:3800]
           AS description,
       completed, completed_at,
       (SELECT full_name FROM person_names WHERE person = task.completed_by) AS completed_by,
       round(estimated_mins)::INTEGER AS estimated_mins, round(estimated_hours)::INTEGER AS estimated_hours
FROM current_tasks AS task
