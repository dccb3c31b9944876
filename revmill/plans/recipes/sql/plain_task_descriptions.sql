SELECT id, updated_at,
       description.replace('&lt;', '<').replace('&gt;', '>').regexp_replace('(?s)<.*?>', '', 'g') AS plain_text,
       length(plain_text) <= 3800 AS fits_warehouse
FROM tasks
