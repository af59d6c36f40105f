SELECT *, '/analytics?dimension=ou:LEVEL-5;&dimension=dx:' || subject || ';&dimension=pe:' || period_code
          || ';&displayProperty=NAME&showHierarchy=true&tableLayout=true&columns=dx;pe&rows=ou'
          || '&hideEmptyRows=true&paging=false' AS request_path
FROM (
    SELECT run_id, period_code, ((place + 4) // 5)::INT AS batch_no, count(*)::INT AS element_count,
           string_agg(data_element, ';' ORDER BY row_no) AS subject
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, period_code ORDER BY row_no) AS place
          FROM {{run_work_grid}} WHERE decision = 'fetch')
    GROUP BY ALL
)
