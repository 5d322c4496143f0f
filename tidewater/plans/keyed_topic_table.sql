WITH latest AS (SELECT kafka_partition, decode(record_key) AS record_key, kafka_offset, decode(value) AS value,
       row_number() OVER (PARTITION BY kafka_partition, record_key ORDER BY kafka_offset DESC) AS place
  FROM relay_records WHERE topic = 'gauge-raw' AND txn_status = 'committed' AND record_key IS NOT NULL)
SELECT kafka_partition, record_key, kafka_offset, value FROM latest WHERE place = 1 AND value IS NOT NULL
