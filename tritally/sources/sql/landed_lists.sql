-- The metadata calls of each lookup list, and whether all of that list's requests were answered.
SELECT *, bool_and(answered) OVER (PARTITION BY source_system, kind) AS refreshed
FROM (
    SELECT *, subject AS kind, bool_or(usable) OVER (PARTITION BY source_system, subject, request_id) AS answered
    FROM {{judged_responses}}
    WHERE feed = 'metadata' AND source_system IN ('KHIS', 'DATIM')
      AND subject IN ('dataElements', 'categoryOptionCombos', 'organisationUnits')
)
