-- uses: projects_flat
SELECT project_id AS id, assigned_users FROM projects_flat
