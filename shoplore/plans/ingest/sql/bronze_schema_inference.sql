-- uses: raw_value_kinds
SELECT source_name, column_name,
       count(*) FILTER (kind = 'null') AS null_count,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'timestamp') AS timestamp_count,
       count(*) FILTER (kind = 'text') AS text_count,
       CASE WHEN bool_and(kind = 'integer' AND try_cast(value AS INTEGER) IS NOT NULL)
                 FILTER (kind <> 'null') THEN 'int'
            WHEN bool_and(kind = 'integer') FILTER (kind <> 'null') THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'decimal')) FILTER (kind <> 'null') THEN 'double'
            WHEN bool_and(kind = 'timestamp') FILTER (kind <> 'null') THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM raw_value_kinds
GROUP BY source_name, column_name
