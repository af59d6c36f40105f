-- The org units with their cross-system site code.
SELECT *, trim(replace(unit_code, 'Keipsl', ''), ' ') AS site_code FROM org_units
