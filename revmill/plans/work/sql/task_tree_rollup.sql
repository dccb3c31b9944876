-- uses: current_tasks, task_paths
SELECT task_id, count(*) AS subtree_tasks, count(*) FILTER (completed) AS completed_tasks,
       (max(level) - min(level))::INTEGER AS height, sum(estimate)::BIGINT AS estimate_minutes
FROM (SELECT id, unnest(path) AS task_id, len(path) AS level FROM task_paths)
JOIN current_tasks USING (id)
GROUP BY task_id
