-- uses: task_assignments, person_names
SELECT person_id, full_name, count(*) AS tasks, count(*) FILTER (completed IS NOT TRUE) AS open_tasks,
       sum(if(completed, 0, estimate))::BIGINT AS open_minutes,
       sum(if(completed, 0, estimate) / team_size) AS shared_open_minutes
FROM task_assignments LEFT JOIN person_names ON person = person_id
GROUP BY 1, 2
