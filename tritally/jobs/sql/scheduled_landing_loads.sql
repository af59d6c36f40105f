-- Stored rows have no landing date, and come first.
WITH marked AS (
    SELECT *, fetched_at::DATE AS landing_date, row_number() OVER in_order = 1 AS is_first,
           lag(value_text) OVER in_order AS previous
    FROM {{deliveries}}
    WINDOW in_order AS (
        PARTITION BY source_system, data_element, org_unit, period_code, category_combo, attribute_combo
        ORDER BY fetched_at::DATE NULLS FIRST, place)
), keys AS (
    SELECT landing_date, source_system, period_code, count(*) AS arrivals, bool_or(is_first) AS is_new,
           first(previous ORDER BY place) IS DISTINCT FROM last(value_text ORDER BY place) AS differs,
           count(*) FILTER (is_first OR value_text IS DISTINCT FROM previous) AS versions
    FROM marked
    GROUP BY landing_date, source_system, data_element, org_unit, period_code, category_combo, attribute_combo
), landings AS (
    SELECT landing_date, source_system, period_code, sum(arrivals)::BIGINT AS arrivals,
           count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND differs) AS changed,
           count(*) FILTER (NOT is_new AND NOT differs) AS unchanged, sum(versions) AS versions
    FROM keys GROUP BY ALL
)
SELECT * EXCLUDE (versions), (sum(inserted) OVER so_far)::BIGINT AS facts_after,
       (sum(versions) OVER so_far)::BIGINT AS versions_after
FROM landings
WINDOW so_far AS (PARTITION BY source_system, period_code ORDER BY landing_date NULLS FIRST)
QUALIFY landing_date IS NOT NULL
