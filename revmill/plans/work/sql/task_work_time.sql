-- uses: current_tasks, opening_hours
SELECT id AS task_id, list_name,
       if(coalesce(estimated_hours, estimated_mins) IS NULL, NULL, estimate) AS estimate_minutes,
       (epoch_us(completed_at) - epoch_us(created_at)) // 60000000 AS elapsed_minutes,
       (SELECT ifnull(sum(epoch_us(least(closes, completed_at)) - epoch_us(greatest(opens, created_at))), 0)
        FROM opening_hours
        WHERE opens < completed_at AND closes > created_at)::BIGINT // 60000000 AS working_minutes,
       elapsed_minutes / nullif(estimate_minutes, 0) AS overrun_ratio
FROM current_tasks
WHERE completed AND completed_at >= created_at
