SELECT * FROM item_loads
