WITH $pages,
$items
SELECT topic, msg_partition, msg_offset, item_pos::INT AS item_pos,
    json_type(item) = 'OBJECT' AS is_object
FROM elements
WHERE topic <> 'WireDesk'
