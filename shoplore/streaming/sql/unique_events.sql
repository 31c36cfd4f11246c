-- uses: silver_clickstream
SELECT DISTINCT * FROM silver_clickstream
