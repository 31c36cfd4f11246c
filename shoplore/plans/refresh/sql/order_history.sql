-- uses: silver_orders
WITH updates AS (
    SELECT DISTINCT update_id, exported_at AS valid_from, nullif(COLUMNS('^(order_id|customer_id|order_status)$'), ''),
           timezone('UTC', try_cast(
               regexp_replace(regexp_replace(
                   regexp_extract(COLUMNS('^order_.*_(timestamp|at|date)$'),
                       '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?) *$', 1),
                   '^(.{10})$', '\1 00:00:00'), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ))
    FROM raw_order_updates
)
SELECT order_id, row_number() OVER in_order::INT AS version_number, update_id, valid_from,
       lead(valid_from) OVER in_order AS valid_to, * EXCLUDE (order_id, update_id, valid_from)
FROM (SELECT DISTINCT NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from, * FROM silver_orders
      UNION ALL
      SELECT * FROM updates u
      WHERE NOT EXISTS (FROM updates later
                        WHERE later.order_id = u.order_id AND later.update_id > u.update_id
                          AND later.valid_from <= u.valid_from))
WHERE order_id IS NOT NULL
WINDOW in_order AS (PARTITION BY order_id ORDER BY update_id NULLS FIRST)
