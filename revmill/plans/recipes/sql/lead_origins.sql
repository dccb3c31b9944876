SELECT leadid, if(lead_source <> '', lead_source, 'Blank') AS lead_source,
       if(media <> '', media, 'NoMedia') AS media, if(country IN ('0', ''), 'None', country) AS country
FROM leads
