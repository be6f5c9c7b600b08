WITH closing AS (
    SELECT shk_id, dt::DATE AS stock_date, place_id, volume_sm FROM item_loads WHERE shk_id <> 0
    QUALIFY row_number() OVER (PARTITION BY shk_id, dt::DATE ORDER BY (dt, place_id, nm_id, volume_sm) DESC) = 1
), stays AS (
    SELECT *, lag(place_id) OVER item AS came_from, lead(stock_date, 1, DATE 'infinity') OVER item AS ends
    FROM closing WINDOW item AS (PARTITION BY shk_id ORDER BY stock_date)
), movements AS (
    SELECT place_id, stock_date, count(*) FILTER (arrives) AS arrived, count(*) FILTER (NOT arrives) AS departed
    FROM (
        SELECT place_id, stock_date, true AS arrives FROM stays WHERE came_from IS DISTINCT FROM place_id
        UNION ALL
        SELECT came_from, stock_date, false FROM stays WHERE came_from <> place_id
    )
    GROUP BY ALL
)
SELECT m.*, count(shk_id) AS closing_items, coalesce(sum(volume_sm), 0) AS closing_volume
FROM movements m
LEFT JOIN stays ON stays.place_id = m.place_id AND stays.stock_date <= m.stock_date AND m.stock_date < ends
GROUP BY ALL
