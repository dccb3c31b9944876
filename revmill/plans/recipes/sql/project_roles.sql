-- uses: person_names
SELECT id, maker.full_name AS creator, head.full_name AS manager
FROM projects
LEFT JOIN person_names AS maker
  ON maker.person = try_cast(try_cast(creator AS JSON) ->> '$.id' AS DECIMAL(38,18))
LEFT JOIN person_names AS head
  ON head.person = try_cast(try_cast(manager AS JSON) ->> '$.id' AS DECIMAL(38,18))
