-- uses: matched_interactions, active_leads
-- One row per distinct id list and active lead that equals one of its pieces.
SELECT customer_ids, len(pieces) AS piece_count, leadid,
       if(len(pieces) > 1, 'Y', 'N') AS is_returning,
       ifnull(array_to_string([piece FOR piece IN pieces IF piece <> leadid], ','), '') AS previous_lead_ids,
       lag(status) OVER entry_order AS previous_status,
       lead(date_entered) OVER entry_order AS next_entered_at
FROM (SELECT DISTINCT customer_ids, string_split(customer_ids, ',') AS pieces, unnest(pieces) AS leadid
      FROM matched_interactions)
JOIN active_leads USING (leadid)
WINDOW entry_order AS (PARTITION BY customer_ids ORDER BY date_entered, leadid)
