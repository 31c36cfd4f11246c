-- uses: raw_values
SELECT source_name, column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(value, '') = '') AS null_count,
       coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM raw_values
GROUP BY ALL
