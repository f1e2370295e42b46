WITH marked AS (
    SELECT msg_offset, first(msg_offset) OVER copies AS original, batch_id <> first(batch_id) OVER copies AS crossed,
           coalesce(octet_length(payload) > 0, false) AND row_number() OVER copies > 1 AS is_resend
    FROM topic_messages WINDOW copies AS (PARTITION BY payload ORDER BY msg_offset)
)
SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       arg_min(original, msg_offset) AS original_offset, count(*) FILTER (crossed) AS cross_batch
FROM (SELECT *, count(*) FILTER (NOT is_resend) OVER (ORDER BY msg_offset) AS run FROM marked)
WHERE is_resend GROUP BY run
