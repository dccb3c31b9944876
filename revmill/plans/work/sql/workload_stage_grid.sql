-- uses: task_assignments
SELECT person_id,
       count(*) FILTER (stage_name = 'Backlog') AS backlog,
       count(*) FILTER (stage_name = 'Planned') AS planned,
       count(*) FILTER (stage_name = 'Doing') AS doing,
       count(*) FILTER (stage_name = 'Review') AS review,
       count(*) FILTER (stage_name = 'Done') AS done,
       count(*) - backlog - planned - doing - review - done AS other_stage
FROM task_assignments
GROUP BY person_id
