-- uses: billing_summary_per_run
SELECT * EXCLUDE (run) FROM billing_summary_per_run WHERE run = 'today'
