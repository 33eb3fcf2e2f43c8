WITH flat AS (
  SELECT data.trade_id AS trade_id, data.trader_id AS trader_id, data.symbol AS symbol, data.price AS price,
         data.quantity AS quantity, data.trade_timestamp AS trade_timestamp,
         data.ingestion_timestamp AS ingestion_timestamp, data.exchange AS exchange, data.side AS side,
         data.broker AS broker, data.metadata.source AS source, data.metadata.version AS version,
         topic, "partition", "offset", kafka_timestamp, ingestion_time
  FROM bronze_trades
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trade_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_cast(replace(trade_timestamp, 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS et
  FROM flat
), flags AS (
  SELECT *,
         trade_id IS NULL AS f1,
         trader_id IS NULL AS f2,
         price IS NULL AS f3,
         price IS NOT NULL AND NOT (isfinite(price) AND price > 0) AS f4,
         quantity IS NULL AS f5,
         quantity IS NOT NULL AND quantity <= 0 AS f6,
         et IS NULL AS f7,
         et IS NOT NULL AND NOT coalesce(et <= ingestion_time, false) AS f8,
         NOT coalesce(side IN ('BUY', 'SELL'), false) AS f9,
         NOT coalesce(exchange IN ('NYSE', 'NASDAQ', 'BINANCE'), false) AS f10
  FROM parsed
), valid AS (
  SELECT * FROM flags WHERE NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7 OR f8 OR f9 OR f10)
)
, first_arrival AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY kafka_timestamp, "partition", "offset") = 1
), bucketed AS (
  SELECT *, (epoch_us(et) // 900000000) * 900000000 AS start_us, CAST(round(price * 100) AS BIGINT) AS c FROM first_arrival
)
, cutoff AS (
  SELECT epoch_us(max(et)) - 600000000 AS watermark_us FROM valid
)
SELECT struct_pack(start := to_timestamp(start_us // 1000000), "end" := to_timestamp((start_us + 900000000) // 1000000)) AS "window",
       trader_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) AS BIGINT) AS trade_count,
       CAST(floor((2 * sum(c) + count(*)) / (2 * count(*))) AS DOUBLE) / 100 AS avg_price,
       CAST(sum(c * quantity) AS DOUBLE) / 100 AS total_trade_value
FROM bucketed
WHERE start_us + 900000000 <= (SELECT watermark_us FROM cutoff)
GROUP BY start_us, trader_id
