-- uses: lead_scores
SELECT flag, leads,
       ((2000 * leads + all_rows) // nullif(2 * all_rows, 0) * 0.1)::DECIMAL(4,1) AS share_percent
FROM (SELECT count(*) AS all_rows,
             count(*) FILTER (sla_breach = 'Y') AS sla_breach,
             count(*) FILTER (stale_new = 'Y') AS stale_new,
             count(*) FILTER (zero_contact = 'Y') AS zero_contact,
             count(*) FILTER (unassigned = 'Y') AS unassigned,
             count(*) FILTER (returning_lost = 'Y') AS returning_lost,
             count(*) FILTER (no_outbound_calls = 'Y') AS no_outbound_calls,
             count(*) FILTER (overdue_lifetime = 'Y') AS overdue_lifetime,
             count(*) FILTER (quality_tier = 'Critical') AS critical,
             count(*) FILTER (quality_tier IN ('Critical', 'Problematic')) AS critical_or_problematic
      FROM lead_scores)
UNPIVOT (leads FOR flag IN (COLUMNS(* EXCLUDE all_rows)))
