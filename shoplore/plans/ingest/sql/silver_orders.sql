SELECT nullif(COLUMNS('^(order_id|customer_id|order_status)$'), ''),
       timezone('UTC', try_cast(
           regexp_replace(regexp_replace(
               regexp_extract(COLUMNS('_(timestamp|at|date)$'),
                              '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?) *$', 1),
               '^(.{10})$', '\1 00:00:00'), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ))
FROM raw_orders
