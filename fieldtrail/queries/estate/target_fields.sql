-- The named fields of current transformations that end a link and start none.
-- uses: current_mentions, linked_pairs
SELECT * FROM current_mentions m
SEMI JOIN linked_pairs ending ON ending.message_id = m.message_id AND ending.dst_id = m.id
ANTI JOIN linked_pairs starting ON starting.message_id = m.message_id AND starting.src_id = m.id
