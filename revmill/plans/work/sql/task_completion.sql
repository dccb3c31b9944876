-- uses: current_tasks
SELECT project_id, list_name, count(*) AS tasks, count(*) FILTER (completed IS NOT TRUE) AS open_tasks,
       count(*) FILTER (completed) AS completed_tasks, completed_tasks / count(*) AS completion_rate,
       avg(percent_progress) AS mean_progress
FROM current_tasks
GROUP BY 1, 2
