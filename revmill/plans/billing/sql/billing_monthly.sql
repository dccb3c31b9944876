-- uses: monthly_totals_per_run
SELECT * EXCLUDE (run) FROM monthly_totals_per_run WHERE run = 'today'
