WITH c AS (SELECT DISTINCT record_id, decode(value) AS value FROM relay_records
           WHERE topic = 'numbers' AND txn_status = 'committed' AND value IS NOT NULL)
SELECT value FROM c
