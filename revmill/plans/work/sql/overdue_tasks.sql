-- uses: current_tasks
SELECT task.id AS task_id, projects.id AS project_id, task.title, stage_name, end_date AS deadline,
       (DATE '2026-02-26' - end_date)::INTEGER AS days_overdue
FROM current_tasks AS task
JOIN projects ON projects.id = try_cast(task.project_id AS DECIMAL(38,18))
WHERE completed IS NOT TRUE AND end_date < DATE '2026-02-26'
