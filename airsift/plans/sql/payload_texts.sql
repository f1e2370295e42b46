SELECT msg_offset, try(decode(payload)) AS text FROM topic_messages
