WITH q AS (SELECT DISTINCT product, requested_at AS t FROM price_requests),
c AS (SELECT DISTINCT ON (q.product, t, seller) q.product, t, seller, offer_id, price
      FROM q JOIN offers o ON o.product = q.product AND listed_at <= t WHERE price IS NOT NULL
      ORDER BY q.product, t, seller, listed_at DESC, offer_id DESC),
a AS (SELECT DISTINCT ON (product, t) product, t, count(*) OVER (PARTITION BY product, t) AS n, offer_id, seller, price
      FROM c ORDER BY product, t, price, offer_id)
SELECT request_id, coalesce(n, 0) AS sellers, offer_id AS best_offer_id, seller AS best_seller, price AS best_price
FROM price_requests r LEFT JOIN a ON a.product = r.product AND t = requested_at
