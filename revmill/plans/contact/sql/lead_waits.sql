-- uses: mentions, opening_hours
WITH touched AS (
    SELECT product, date_entered, status,
           (SELECT min(interaction_at) FROM mentions
            WHERE mentions.leadid = leads.leadid AND products = 'lead - ' || product
              AND interaction_at >= date_entered) AS touched_at
    FROM leads
    WHERE product IS NOT NULL AND date_entered IS NOT NULL)
SELECT *, if(touched_at IS NULL, NULL, round(
           (SELECT ifnull(sum(epoch_us(least(closes, touched_at))
                              - epoch_us(greatest(opens, date_entered))), 0)
            FROM opening_hours WHERE opens < touched_at AND closes > date_entered) / 3.6e9)) AS waited
FROM touched
