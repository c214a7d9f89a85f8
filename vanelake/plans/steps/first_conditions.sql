SELECT msg_partition, msg_offset, weather_main AS condition_group, weather_description
FROM message_leaves
