SELECT nullif(COLUMNS(*), '') FROM raw_customers
