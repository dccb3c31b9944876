SELECT leadid AS lead_id, phone_mobile AS phone, emails AS email, assign_to AS agent FROM leads
