SELECT CAST(ingestion_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS stored_rows, CAST(ceil(count(*) / 1000000) AS BIGINT) AS files
FROM bronze_trades GROUP BY 1
