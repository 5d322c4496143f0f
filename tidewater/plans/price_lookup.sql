SELECT q.request_id, o.offer_id, o.seller, o.price,
       o.product || ' in ' || coalesce(o.seller, 'null') || ' price is ' || CAST(o.price AS VARCHAR) AS line
FROM price_requests q JOIN offers o ON o.product = q.product
WHERE q.product IS NOT NULL AND o.price IS NOT NULL
