SELECT * REPLACE (
       timezone('UTC', try_cast(
           regexp_replace(regexp_replace(
               regexp_extract(event_timestamp,
                              '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?) *$', 1),
               '^(.{10})$', '\1 00:00:00'), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ)) AS event_timestamp),
       coalesce(event_type IN ('page_view', 'checkout_start') OR product_id <> 'nan', false) AS is_kept
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_clickstream)
