-- uses: current_tasks
SELECT project_id, calendar_day, count(*) FILTER (opens = calendar_day) AS opened,
       count(*) FILTER (closes = calendar_day) AS closed,
       count(*) FILTER (closes IS NULL OR closes > calendar_day) AS open_tasks
FROM (SELECT project_id, created_at::DATE AS opens,
             if(completed, greatest(opens, ifnull(completed_at, updated_at)::DATE), NULL) AS closes,
             unnest(generate_series(opens, DATE '2026-02-26', INTERVAL 1 DAY))::DATE AS calendar_day
      FROM current_tasks)
GROUP BY 1, 2
