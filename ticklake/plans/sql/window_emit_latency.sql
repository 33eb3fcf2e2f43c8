WITH arrivals AS (
  SELECT *,
         row_number() OVER (ORDER BY kafka_timestamp, "partition", "offset", trade_id) AS pos,
         epoch_us(max(trade_timestamp) OVER (ORDER BY kafka_timestamp, "partition", "offset", trade_id
                                             ROWS UNBOUNDED PRECEDING)) AS running_max_us,
         (epoch_us(trade_timestamp) // 900000000) * 900000000 AS start_us
  FROM silver_trades
), windows AS (
  SELECT start_us, count(*) AS trade_count FROM arrivals GROUP BY start_us
), closing AS (
  SELECT w.start_us, min(a.pos) AS close_pos
  FROM windows w JOIN arrivals a ON a.running_max_us - 600000000 >= w.start_us + 900000000
  GROUP BY w.start_us
)
SELECT struct_pack(start := to_timestamp(w.start_us // 1000000), "end" := to_timestamp((w.start_us + 900000000) // 1000000)) AS "window",
       CAST(w.trade_count AS BIGINT) AS trade_count,
       c_row.kafka_timestamp AS closed_at,
       (epoch_us(c_row.kafka_timestamp) - (w.start_us + 900000000)) / 1e6 AS lag_seconds,
       CAST((SELECT count(*) FROM arrivals a WHERE a.start_us = w.start_us AND a.pos > c.close_pos) AS BIGINT) AS late_rows
FROM windows w
LEFT JOIN closing c ON c.start_us = w.start_us
LEFT JOIN arrivals c_row ON c_row.pos = c.close_pos
