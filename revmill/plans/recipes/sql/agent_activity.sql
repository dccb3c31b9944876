SELECT admin_user_name, count(*) AS total_interactions,
       count(*) FILTER (interaction = 'call' AND status = 'answered') AS answered_calls,
       count(*) FILTER (interaction = 'call' AND status = 'not_answered') AS unanswered_calls,
       count(*) FILTER (interaction = 'omni_channel') AS whatsapp_messages,
       count(*) FILTER (interaction = 'email') AS emails
FROM (SELECT DISTINCT ON (interaction_id) * FROM interactions)
GROUP BY admin_user_name
