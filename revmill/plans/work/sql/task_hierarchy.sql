-- uses: current_tasks, task_paths
SELECT id AS task_id, path[1] AS root_id, (len(path) - 1)::INTEGER AS depth,
       CASE WHEN path IS NULL THEN 'cycle' WHEN missing_parent IS NULL THEN 'ok'
            ELSE 'orphaned' END AS link_state
FROM current_tasks LEFT JOIN task_paths USING (id)
