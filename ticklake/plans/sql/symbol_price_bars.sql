WITH ranked AS (
  SELECT *, (epoch_us(trade_timestamp) // 900000000) * 900000000 AS start_us,
         (trade_timestamp, kafka_timestamp, "partition", "offset", trade_id) AS place
  FROM silver_trades
)
SELECT struct_pack(start := to_timestamp(start_us // 1000000), "end" := to_timestamp((start_us + 900000000) // 1000000)) AS "window",
       symbol, arg_min(price, place) AS open_price, max(price) AS high_price, min(price) AS low_price, arg_max(price, place) AS close_price,
       CAST(sum(quantity) AS BIGINT) AS volume, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM ranked
WHERE start_us + 900000000 <= (SELECT epoch_us(max(trade_timestamp)) - 600000000 FROM silver_trades)
GROUP BY start_us, symbol
