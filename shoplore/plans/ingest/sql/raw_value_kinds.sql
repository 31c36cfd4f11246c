-- uses: raw_values
SELECT *,
       CASE WHEN coalesce(value, '') = '' THEN 'null'
            WHEN regexp_full_match(value, ' *[+-]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'decimal'
            WHEN as_time IS NOT NULL THEN 'timestamp'
            ELSE 'text' END AS kind
FROM (SELECT *,
       timezone('UTC', try_cast(
           regexp_replace(regexp_replace(
               regexp_extract(value,
                              '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?) *$', 1),
               '^(.{10})$', '\1 00:00:00'), '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ)) AS as_time
      FROM raw_values)
