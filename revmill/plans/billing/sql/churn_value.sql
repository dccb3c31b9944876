-- uses: final_bill_values_per_run
SELECT * EXCLUDE (run) FROM final_bill_values_per_run WHERE run = 'today'
