-- The runs that the billing statements describe: today's, today's with every line counted once,
-- and the one a quarter earlier.
SELECT *
FROM (VALUES ('today', DATE '2025-02-26', DATE '2025-08-01', TIMESTAMP 'infinity', false),
             ('deduped', DATE '2025-02-26', DATE '2025-08-01', TIMESTAMP 'infinity', true),
             ('earlier', DATE '2024-12-01', DATE '2025-05-01', TIMESTAMP '2025-11-27', false))
     AS runs(run, reads_from, owns_from, sees_until, counts_once)
