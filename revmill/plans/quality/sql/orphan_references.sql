WITH pointers(link, pointer, resolves) AS (
    SELECT 'opportunity_lead', leadid, leadid IN (SELECT leadid FROM leads) FROM opportunities
    UNION ALL
    SELECT 'lead_account', accountid, accountid IN (SELECT accountid FROM customers) FROM leads
    UNION ALL
    SELECT 'lead_campaign', campaignnum, campaignnum IN (SELECT campaignid FROM campaign_costs) FROM leads
    UNION ALL
    SELECT 'line_invoice', invoice_id, invoice_id IN (SELECT invoice_id FROM invoices) FROM billing_lines
    UNION ALL
    SELECT 'task_parent', parent_id, parent_id IN (SELECT id FROM tasks) FROM tasks
    UNION ALL
    SELECT 'task_completer', completed_by, completed_by IN (SELECT id FROM people) FROM tasks)
SELECT links.link, count(pointers.link) AS total_rows, total_rows - count(pointer) AS null_rows,
       count(pointer) FILTER (NOT resolves) AS orphan_rows,
       count(DISTINCT pointer) FILTER (NOT resolves) AS orphan_values
FROM unnest(['opportunity_lead', 'lead_account', 'lead_campaign', 'line_invoice', 'task_parent',
             'task_completer']) AS links(link)
LEFT JOIN pointers ON pointers.link = links.link
GROUP BY 1
