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
), msgs AS (
  SELECT *, (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7 OR f8 OR f9 OR f10) AS failed
  FROM flags QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), again AS (
  SELECT *,
         translate(trim(side, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_side,
         translate(trim(exchange, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_exchange
  FROM msgs WHERE failed AND NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7)
)
SELECT topic, "partition", "offset", trade_id, trade_timestamp, side, exchange,
       concat_ws(', ', CASE WHEN f8 THEN 'future_trade_timestamp' END, CASE WHEN f9 THEN 'invalid_side' END,
                 CASE WHEN f10 THEN 'invalid_exchange' END) AS changed_rules,
       trade_id IN (SELECT trade_id FROM msgs WHERE NOT failed) AS in_silver
FROM again
WHERE et <= ingestion_time + INTERVAL 5 MINUTE AND new_side IN ('BUY', 'SELL') AND new_exchange IN ('NYSE', 'NASDAQ', 'BINANCE')
