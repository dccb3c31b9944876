-- uses: person_names
WITH parsed AS (
    SELECT * EXCLUDE (creator, manager, category, created_at, updated_at),
           try_cast(try_cast(COLUMNS('^(creator|manager|category)$') AS JSON) ->> '$.id' AS DECIMAL(38,18)),
           try_cast(regexp_extract(
               COLUMNS('^(created_at|updated_at)$'),
               '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$',
               1) AS TIMESTAMP),
           try_cast(assigned AS JSON) ->> '$[*]' AS team
    FROM projects)
SELECT parsed.id AS project_id, title[:1000] AS title, created_at,
       (SELECT full_name[:1000] FROM person_names WHERE person = parsed.creator) AS creator,
       (SELECT full_name[:1000] FROM person_names WHERE person = parsed.manager) AS manager,
       (SELECT string_agg(full_name, ', ' ORDER BY slot)
        FROM (SELECT unnest(team) AS member, generate_subscripts(team, 1) AS slot)
        JOIN person_names ON person = try_cast(member AS DECIMAL(38,18))) AS assigned_users,
       (SELECT category_name[:1000] FROM categories WHERE categories.id = parsed.category) AS category,
       start_date, end_date, updated_at, description
FROM parsed
