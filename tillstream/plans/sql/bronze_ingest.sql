SELECT * EXCLUDE (topic_partition, topic_offset) FROM ({{decoded_orders}})
