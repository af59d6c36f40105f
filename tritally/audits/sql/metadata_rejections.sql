SELECT * FROM {{checked_list_entries}} WHERE violations IS NOT NULL
