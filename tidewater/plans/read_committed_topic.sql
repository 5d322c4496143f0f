SELECT DISTINCT record_id, kafka_partition, kafka_offset, decode(value) AS value
FROM relay_records WHERE topic = 'gauge-raw' AND txn_status = 'committed'
