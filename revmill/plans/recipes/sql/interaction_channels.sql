SELECT interaction_id,
       CASE interaction WHEN 'call' THEN 'Phone' WHEN 'omni_channel' THEN 'WhatsApp'
                        WHEN 'email' THEN 'Email' ELSE 'Unknown' END AS channel,
       ifnull(direction, 'NONE') AS direction, if(interaction = 'email', 'Sent', status) AS status
FROM interactions
