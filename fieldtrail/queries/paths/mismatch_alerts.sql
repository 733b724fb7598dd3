-- The message and webhook payload for each map name's longest mismatch.
-- uses: longest_mismatch, simple_paths
SELECT *, to_json({
    username: 'NotificationBot', icon_emoji: ':satellite:',
    attachments: [{color: '#9733EE', fields: [
        {title: 'New Incoming Message :Cloud ETL:', value: message, short: 'false'}]}]
    })::VARCHAR AS payload
FROM (
    SELECT m.map_name, m.hops,
           'There is a mismatch of DataType on map:' || m.map_name || chr(10) || 'path:' || chr(10)
           || array_to_string(
               [printf('map:%s.layer:%s.column:%s.datatype:%s', s.map, s.layer, s.name, s.type)
                FOR s IN steps], '=>' || chr(10)) AS message
    FROM longest_mismatch m JOIN simple_paths USING (path))
