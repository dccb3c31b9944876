-- uses: projects_flat
SELECT project_id::VARCHAR AS project_code, created_at, updated_at::DATE AS updated_on,
       if(written % 1 = 0, try_cast(written AS BIGINT), NULL) AS category_id
FROM projects_flat
JOIN (SELECT id, try_cast(try_cast(category AS JSON) ->> '$.id' AS DECIMAL(38,18)) AS written FROM projects)
  ON id = project_id
