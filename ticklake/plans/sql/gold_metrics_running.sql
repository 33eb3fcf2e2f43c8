WITH bucketed AS (
  SELECT *, (epoch_us(trade_timestamp) // 900000000) * 900000000 AS start_us,
         CAST(round(price * 100) AS BIGINT) AS c
  FROM silver_trades
)
SELECT struct_pack(start := to_timestamp(start_us // 1000000), "end" := to_timestamp((start_us + 900000000) // 1000000)) AS "window",
       trader_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) AS BIGINT) AS trade_count,
       CAST(floor((2 * sum(c) + count(*)) / (2 * count(*))) AS DOUBLE) / 100 AS avg_price,
       CAST(sum(c * quantity) AS DOUBLE) / 100 AS total_trade_value
FROM bucketed GROUP BY start_us, trader_id
