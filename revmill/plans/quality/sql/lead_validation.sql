SELECT leadid, reasons, len(string_split(reasons, ','))::INTEGER AS reason_count
FROM (SELECT leadid, concat_ws(',',
          if(date_entered IS NULL, 'no_entry_time', NULL),
          if(date_entered >= DATE '2026-02-27', 'future_entry', NULL),
          if(product IS NULL, 'no_product', NULL),
          if(status IS NULL, 'no_status', NULL),
          if(first_name || last_name IS NULL, 'no_name', NULL),
          if(leadid = 'xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx' OR status = 'Invalid_test'
             OR concat_ws(' ', first_name, last_name) ILIKE '%test%', 'test_record', NULL),
          if(date_converted < date_entered, 'converted_before_entry', NULL)) AS reasons
      FROM leads)
WHERE reasons <> ''
