-- Event types outside the allowed domain.
SELECT event_type, COUNT(*) AS rows FROM product_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'purchase', 'refund', 'share')
GROUP BY event_type
