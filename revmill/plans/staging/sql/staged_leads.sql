SELECT * REPLACE (if(media <> '', media, 'NoMedia') AS media)
FROM leads
WHERE date_entered >= DATE '2025-08-01' AND status <> 'Invalid_test'
