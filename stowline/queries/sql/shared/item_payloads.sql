-- Item records with their payload as JSON if it is one object, else null.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS payload
FROM (SELECT *, try(decode(msg_value)) AS text FROM item_topic)
