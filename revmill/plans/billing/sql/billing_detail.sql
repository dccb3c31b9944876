-- uses: billing_detail_per_run
SELECT * EXCLUDE (run) FROM billing_detail_per_run WHERE run = 'today'
