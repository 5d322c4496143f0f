WITH d AS (SELECT DISTINCT record_id, topic, kafka_partition, kafka_offset, txn_status FROM relay_records),
c AS (SELECT topic, kafka_partition, count(*) AS copies FROM relay_records GROUP BY topic, kafka_partition),
g AS (SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS step FROM d)
SELECT g.topic, g.kafka_partition, count(*) FILTER (WHERE txn_status = 'committed') AS committed,
       count(*) FILTER (WHERE txn_status = 'aborted') AS aborted, (any_value(c.copies) - count(*))::BIGINT AS replays,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset, count(*) FILTER (WHERE step > 1) AS gaps
FROM g JOIN c USING (topic, kafka_partition) GROUP BY g.topic, g.kafka_partition
