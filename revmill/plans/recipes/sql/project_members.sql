SELECT id, (place - 1)::INTEGER AS slot, if(member % 1 = 0, try_cast(member AS BIGINT), NULL) AS person_id
FROM projects
LEFT JOIN (SELECT id, generate_subscripts(team, 1) AS place, try_cast(unnest(team) AS DECIMAL(38,18)) AS member
           FROM (SELECT id, try_cast(assigned AS JSON) ->> '$[*]' AS team FROM projects)) USING (id)
