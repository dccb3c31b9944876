-- uses: current_tasks
-- Every task that can be reached from a root, with the ids on the way down to it.
WITH RECURSIVE walk(id, path, missing_parent) AS (
    SELECT id, [id], parent_id FROM current_tasks
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM current_tasks)
    UNION ALL
    SELECT child.id, list_append(path, child.id), missing_parent
    FROM walk JOIN current_tasks AS child ON child.parent_id = walk.id)
SELECT * FROM walk
