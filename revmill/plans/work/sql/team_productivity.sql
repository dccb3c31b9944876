-- uses: current_tasks
WITH weeks AS (
    SELECT completed_by AS person_id, completed_at::DATE - dayofweek(completed_at)::INTEGER AS week_start,
           count(*) AS completed_tasks,
           median((epoch_us(completed_at) - epoch_us(created_at)) / 3.6e9)
               FILTER (completed_at >= created_at) AS median_hours
    FROM current_tasks
    WHERE completed AND completed_at IS NOT NULL AND completed_by IS NOT NULL
    GROUP BY 1, 2)
SELECT *, (SELECT sum(completed_tasks) / 4 FROM weeks AS recent
           WHERE recent.person_id = weeks.person_id
             AND weeks.week_start - recent.week_start BETWEEN 0 AND 21) AS four_week_mean
FROM weeks
