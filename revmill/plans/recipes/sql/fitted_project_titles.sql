SELECT id, title[:1000] AS fitted_title, title[1001:] AS overflow FROM projects
