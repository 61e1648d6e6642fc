SELECT * FROM feed_entities
QUALIFY row_number() OVER (PARTITION BY snapshot_id, entity_pos) = 1
