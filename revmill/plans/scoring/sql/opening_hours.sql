-- Every working day, so that working time can be summed day by day.
SELECT midnight + INTERVAL 9 HOUR AS opens, midnight + INTERVAL 18 HOUR AS closes
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2029-01-01', INTERVAL 1 DAY) AS calendar(midnight)
WHERE dayofweek(midnight) <= 4
