WITH n AS (SELECT count(DISTINCT record_id) AS n FROM relay_records WHERE topic = 'numbers' AND txn_status = 'committed')
SELECT i::BIGINT AS i, 'number_' || i AS value FROM n, range(0, n.n) t(i)
