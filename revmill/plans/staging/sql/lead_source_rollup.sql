-- uses: staged_leads
SELECT (3 - grouping(product) - grouping(lead_source) - grouping(media))::INTEGER AS depth,
       product, lead_source, media, count(*) AS leads, count(buyer) AS sold_leads,
       count(DISTINCT buyer) AS buyers, count(buyer) / nullif(count(*), 0) AS conversion_rate
FROM (SELECT product, if(lead_source <> '', lead_source, 'Blank') AS lead_source, media,
             nullif(customer_id, 0) AS buyer
      FROM staged_leads)
GROUP BY ROLLUP (product, lead_source, media)
