WITH c AS (SELECT DISTINCT record_id, kafka_timestamp, decode(value) AS value FROM relay_records
           WHERE topic = 'numbers' AND txn_status = 'committed' AND value IS NOT NULL)
SELECT strftime(kafka_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS bucket, value AS line FROM c
