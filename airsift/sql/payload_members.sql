-- The top-level members of each payload that is a JSON object; of a repeated key, the last.
SELECT msg_offset, key, arg_max(value::VARCHAR, id) AS token, arg_max(value ->> '$', id) AS text,
       arg_max(type, id) AS type
FROM (SELECT msg_offset, try(decode(payload)) AS body FROM topic_messages) AS bodies,
     json_each(CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END)
GROUP BY ALL
