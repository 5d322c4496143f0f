SELECT DISTINCT record_id AS source_record_id, decode(record_key) AS record_key, decode(value) AS value
FROM relay_records WHERE topic = 'gauge-raw' AND txn_status = 'committed'
