SELECT interaction_id, pieces[1] AS first_id, len(pieces)::INTEGER AS list_length,
       if(pieces IS NULL, NULL,
          ifnull(array_to_string([piece FOR piece IN pieces IF piece <> pieces[1]], ','), '')) AS other_ids
FROM (SELECT interaction_id, string_split(nullif(customer_ids, ''), ',') AS pieces FROM interactions)
