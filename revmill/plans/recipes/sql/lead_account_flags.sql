SELECT leadid, accountid,
       EXISTS (FROM customers WHERE customers.accountid = leads.accountid) AS has_account
FROM leads
