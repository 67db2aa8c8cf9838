WITH RECURSIVE shipments AS (
    SELECT * FROM stg_shipments WHERE ship_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ship_no ORDER BY rec_seq) = 1
), rejected AS (
    SELECT ship_no, 0 AS depth,
           CASE WHEN order_id IS NOT NULL AND NOT EXISTS (FROM stg_orders o WHERE o.order_id = s.order_id)
                    THEN 'no_order'
                WHEN resend_of NOT IN (SELECT ship_no FROM shipments) THEN 'no_original' END AS cause,
           ship_no AS root_ship_no
    FROM shipments s
    WHERE cause IS NOT NULL
    UNION ALL
    SELECT s.ship_no, depth + 1, cause, root_ship_no
    FROM rejected r JOIN shipments s ON s.resend_of = r.ship_no
    WHERE s.order_id IS NULL OR s.order_id IN (SELECT order_id FROM stg_orders)
)
SELECT * FROM rejected
