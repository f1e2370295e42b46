-- uses: payload_fields as fields, decoded as readings, accepted, curated
SELECT batch_id, count(*) AS raw_rows, count(air_index) AS curated_rows, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(air_index), 0)::BIGINT AS index_sum
FROM accepted LEFT JOIN curated USING (arrival) GROUP BY ALL
