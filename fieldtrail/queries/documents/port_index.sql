-- Each port's name and the id of its physical field.
-- uses: ports
SELECT message_id, map_id, transformation_id, port_id, port_name, field_id FROM ports
