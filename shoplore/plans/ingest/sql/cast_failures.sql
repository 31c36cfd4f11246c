-- uses: raw_value_kinds
SELECT source_name, column_name, value AS raw_value, count(*) AS row_count, min(id) AS first_id
FROM raw_value_kinds
WHERE kind <> 'null'
  AND CASE WHEN column_name IN ('price', 'freight_value')
           THEN kind NOT IN ('integer', 'decimal') OR NOT coalesce(isfinite(try_cast(value AS FLOAT)), false)
           ELSE regexp_matches(column_name, '_(timestamp|at|date)$') AND kind <> 'timestamp' END
GROUP BY ALL
