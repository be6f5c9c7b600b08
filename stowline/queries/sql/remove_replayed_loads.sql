SELECT *, count(*) AS copies FROM item_loads GROUP BY ALL
