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
, failures AS (
  SELECT kafka_timestamp, 'missing_trade_id' AS reason FROM flags WHERE f1
  UNION ALL SELECT kafka_timestamp, 'missing_trader_id' FROM flags WHERE f2
  UNION ALL SELECT kafka_timestamp, 'invalid_price_type' FROM flags WHERE f3
  UNION ALL SELECT kafka_timestamp, 'invalid_price_value' FROM flags WHERE f4
  UNION ALL SELECT kafka_timestamp, 'invalid_quantity_type' FROM flags WHERE f5
  UNION ALL SELECT kafka_timestamp, 'invalid_quantity_value' FROM flags WHERE f6
  UNION ALL SELECT kafka_timestamp, 'invalid_trade_timestamp' FROM flags WHERE f7
  UNION ALL SELECT kafka_timestamp, 'future_trade_timestamp' FROM flags WHERE f8
  UNION ALL SELECT kafka_timestamp, 'invalid_side' FROM flags WHERE f9
  UNION ALL SELECT kafka_timestamp, 'invalid_exchange' FROM flags WHERE f10
)
SELECT to_timestamp((epoch_us(kafka_timestamp) // 3600000000) * 3600) AS hour, reason, CAST(count(*) AS BIGINT) AS rows
FROM failures GROUP BY ALL
