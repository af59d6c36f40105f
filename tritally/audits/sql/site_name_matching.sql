WITH units AS (
    SELECT *, lower(regexp_replace(unit_name, '[^A-Za-z0-9]', '', 'g')) AS plain FROM {{coded_org_units}}
)
SELECT d.org_unit AS datim_org_unit, k.org_unit AS khis_org_unit, d.unit_name AS datim_name,
       k.unit_name AS khis_name, levenshtein(d.plain, k.plain)::INT AS distance
FROM units d JOIN units k ON levenshtein(d.plain, k.plain) <= 2
WHERE d.source_system = 'DATIM' AND k.source_system = 'KHIS' AND d.plain <> '' AND k.plain <> ''
  AND NOT EXISTS (
      SELECT 1 FROM units l WHERE l.source_system = 'KHIS' AND l.site_code = d.site_code AND l.site_code <> '')
