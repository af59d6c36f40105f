WITH answers AS (
    SELECT response_id, subject, json_extract(document, '$.extract[*]') AS items
    FROM {{judged_responses}}
    WHERE feed = 'extract' AND usable AND subject IN ('HTSTSTPOS', 'PrEPNEW', 'TXCURR', 'HTSTST', 'TXNEW')
      AND regexp_full_match(period_code, '2024(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY response_id DESC) = 1
), entries AS (
    SELECT *, entry ->> 'period' AS period_code, entry ->> 'indicator_value' AS count_text, [
        CASE WHEN json_type(cell) = 'VARCHAR'
             THEN regexp_replace(cell ->> '$', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END
        FOR cell IN json_extract(entry, ['FacilityCode', 'FacilityName', 'County'])] AS place
    FROM (SELECT response_id, subject, unnest(items) AS entry, generate_subscripts(items, 1)::INT AS entry_no
          FROM answers)
)
SELECT response_id, entry_no, place[1] AS site_code, place[2] AS facility_name, place[3] AS county_name,
       period_code, nullif(period_code, '')[5:6] AS report_month, nullif(period_code, '')[1:4] AS report_year,
       CASE WHEN regexp_full_match(count_text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(count_text AS INT) END AS reported,
       NULL::VARCHAR AS program_name, subject AS indicator_name
FROM entries
