-- uses: task_stage_history
SELECT this.stage_name, following.stage_name AS next_stage, count(*) AS moves,
       median((epoch_us(this.valid_to) - epoch_us(this.valid_from)) / 3.6e9) AS median_hours
FROM task_stage_history AS this
JOIN task_stage_history AS following
  ON following.task_id = this.task_id AND following.period_number = this.period_number + 1
GROUP BY 1, 2
