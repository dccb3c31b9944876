-- uses: active_leads, first_touch, returning_leads, interaction_counts
SELECT leadid, is_returning, previous_lead_ids,
       if(first_response_hours > 4, 'Y', 'N') AS sla_breach,
       if(status = 'New' AND lifetime_days > 1, 'Y', 'N') AS stale_new,
       if(total_interactions = 0 AND status <> 'Converted' AND lead_source <> 'Internet Site',
          'Y', 'N') AS zero_contact,
       if(assign_to = 'unassigned', 'Y', 'N') AS unassigned,
       if(is_returning = 'Y' AND previous_status <> 'Converted', sla_breach, 'N') AS returning_lost,
       if(greatest(answered_calls, unanswered_calls) = 0, 'Y', 'N') AS no_outbound_calls,
       if(lifetime_days >= 5, 'Y', 'N') AS overdue_lifetime
FROM returning_leads
JOIN interaction_counts USING (leadid, is_returning, previous_lead_ids)
JOIN active_leads USING (leadid)
JOIN first_touch USING (leadid)
