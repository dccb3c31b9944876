-- uses: billing_summary_per_run, billing_summary
SELECT deduped.* EXCLUDE (run),
       (billing_summary.total_features - deduped.total_features)::DECIMAL(28,2) AS overstatement
FROM billing_summary_per_run AS deduped JOIN billing_summary USING (invoice_date)
WHERE run = 'deduped'
