WITH runs AS (SELECT * FROM {{run_date_windows}} WHERE verdict = 'accepted')
SELECT run_id, CASE WHEN subject IN ('facility', 'community') THEN 'DATIM' ELSE 'KHIS' END AS source_system,
       'data_values' AS feed, subject, NULL::VARCHAR AS period_code,
       format('/api/dataValueSets?dataSet={}&startDate={}&endDate={}&orgUnit=ROOT&children=true',
              subject, window_start, window_end) AS request_path
FROM (SELECT *, unnest(['CT', 'PMTCT', 'HIV_TB', 'facility', 'community']) AS subject FROM runs)
UNION ALL
SELECT run_id, unnest(['KHIS', 'DATIM']), 'metadata', subject, NULL,
       CASE WHEN subject = 'organisationUnits'
            THEN '/api/organisationUnits/ROOT?fields=id,name,code&paging=false&includeDescendants=true'
            ELSE format('/api/{}?fields=id,name,shortName&paging=false', subject) END
FROM (SELECT *, unnest(['dataElements', 'categoryOptionCombos', 'organisationUnits']) AS subject FROM runs)
UNION ALL
SELECT run_id, 'NDW', 'extract', subject, period_code,
       format('/api/Dataset/v2?pageNumber=1&pageSize=5000&code=DEA&name=DataExchange&indicatorName={}&period={}',
              subject, period_code)
FROM (SELECT *, unnest(['HTSTSTPOS', 'PrEPNEW', 'TXCURR', 'HTSTST', 'TXNEW']) AS subject FROM {{run_months}})
