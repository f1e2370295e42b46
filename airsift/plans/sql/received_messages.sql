SELECT * FROM topic_messages
