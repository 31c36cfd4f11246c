-- uses: silver_orders
SELECT *
FROM (SELECT *, NULL::BIGINT AS last_update_id FROM silver_orders
      UNION ALL
      SELECT nullif(COLUMNS('^(order_id|customer_id|order_status)$'), ''),
       timezone('UTC', try_cast(
           regexp_replace(regexp_replace(
               regexp_extract(COLUMNS('^order_.*_(timestamp|at|date)$'),
                              '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?) *$', 1),
               '^(.{10})$', '\1 00:00:00'), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ)),
             update_id
      FROM raw_order_updates)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_update_id DESC NULLS LAST) = 1
