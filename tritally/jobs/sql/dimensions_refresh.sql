WITH complete AS (SELECT DISTINCT source_system, kind FROM {{landed_lists}} WHERE refreshed)
SELECT source_system, kind, entry_id, entry_name, short_name, unit_code, true AS refreshed
FROM {{checked_list_entries}} SEMI JOIN complete USING (source_system, kind)
WHERE violations IS NULL
UNION ALL
SELECT *, false FROM {{stored_entries}} ANTI JOIN complete USING (source_system, kind)
