-- uses: current_tasks
SELECT projects.id AS project_id, projects.start_date, end_date,
       (end_date - projects.start_date)::INTEGER AS duration_days,
       count(task.id) AS tasks, count(*) FILTER (completed) AS completed_tasks,
       completed_tasks / nullif(count(task.id), 0) AS completion_rate,
       min(task.created_at) AS first_task_at, max(completed_at) FILTER (completed) AS last_completed_at
FROM projects
LEFT JOIN current_tasks AS task ON projects.id = try_cast(task.project_id AS DECIMAL(38,18))
GROUP BY 1, 2, 3
