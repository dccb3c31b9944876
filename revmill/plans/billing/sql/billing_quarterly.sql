-- uses: billing_summary
WITH quarters AS (
    SELECT date_trunc('quarter', invoice_date)::DATE AS quarter_start, count(*)::INTEGER AS month_count,
           sum(total_features)::DECIMAL(28,2) AS total_features,
           sum(final_bill)::DECIMAL(28,2) AS final_bill,
           sum(total_features_difference)::DECIMAL(28,2) AS total_features_difference,
           (sum(total_features_difference) - sum(final_bill))::DECIMAL(28,2) AS feature_diff_minus_final_bill,
           sum(total_decreasing_features)::DECIMAL(28,2) AS total_decreasing_features
    FROM billing_summary
    GROUP BY 1)
SELECT this.*,
       (this.total_features::DOUBLE / this.month_count)
           / nullif(base.total_features::DOUBLE / base.month_count, 0) - 1 AS monthly_growth
FROM quarters AS this
LEFT JOIN quarters AS base ON base.quarter_start = this.quarter_start - INTERVAL 3 MONTH
