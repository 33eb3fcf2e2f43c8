WITH scanned AS (
  SELECT *, (epoch_us(trade_timestamp) // 900000000) * 900000000 AS start_us, CAST(round(price * 100) AS BIGINT) AS c,
         epoch_us(max(trade_timestamp) OVER (ORDER BY kafka_timestamp, "partition", "offset", trade_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS latest_us
  FROM silver_trades
), judged AS (
  SELECT *, coalesce(start_us + 900000000 <= latest_us - 600000000, false) AS late FROM scanned
)
SELECT struct_pack(start := to_timestamp(start_us // 1000000), "end" := to_timestamp((start_us + 900000000) // 1000000)) AS "window",
       trader_id,
       CAST(coalesce(sum(quantity) FILTER (NOT late), 0) AS BIGINT) AS before_quantity, CAST(sum(quantity) AS BIGINT) AS after_quantity,
       count(*) FILTER (NOT late) AS before_count, count(*) AS after_count,
       CASE WHEN count(*) FILTER (NOT late) > 0 THEN
         CAST((2 * sum(c) FILTER (NOT late) + count(*) FILTER (NOT late)) // (2 * count(*) FILTER (NOT late)) AS DOUBLE) / 100 END AS before_avg_price,
       CAST((2 * sum(c) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS after_avg_price,
       CAST(coalesce(sum(c * quantity) FILTER (NOT late), 0) AS DOUBLE) / 100 AS before_value, CAST(sum(c * quantity) AS DOUBLE) / 100 AS after_value
FROM judged GROUP BY start_us, trader_id HAVING bool_or(late)
