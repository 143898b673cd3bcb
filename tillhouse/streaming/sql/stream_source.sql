SELECT partition_no, log_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, payload
FROM topic_messages
