-- Each element's first row in the catalog.
SELECT * FROM element_catalog QUALIFY row_number() OVER (PARTITION BY data_element ORDER BY row_no) = 1
