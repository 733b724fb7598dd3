-- Each log file line with its newline, encoded and decoded.
SELECT line_id, host_name, log_file, line_no, to_json(line_text || chr(10))::VARCHAR AS payload,
       line_text || chr(10) AS decoded
FROM log_lines
