-- uses: current_tasks
SELECT person_id, completed, stage_name, estimate, count(*) OVER (PARTITION BY id) AS team_size
FROM current_tasks
LEFT JOIN (SELECT DISTINCT id, try_cast(member AS BIGINT) AS person_id
           FROM (SELECT id, try_cast(unnest(team) AS DECIMAL(38,18)) AS member FROM current_tasks)
           WHERE member = person_id) USING (id)
