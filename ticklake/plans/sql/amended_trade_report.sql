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
, msgs AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY trade_id ORDER BY kafka_timestamp, "partition", "offset") AS first_rn,
         row_number() OVER (PARTITION BY trade_id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS last_rn,
         count(*) OVER (PARTITION BY trade_id) AS copies
  FROM msgs
), versions AS (
  SELECT trade_id, count(DISTINCT (price, quantity, et)) AS versions FROM msgs GROUP BY trade_id
)
SELECT f.trade_id, CAST(f.copies AS BIGINT) AS copies, CAST(v.versions AS BIGINT) AS versions,
       f.price AS kept_price, f.quantity AS kept_quantity, f.et AS kept_trade_timestamp,
       l.price AS last_price, l.quantity AS last_quantity, l.et AS last_trade_timestamp
FROM ranked f
JOIN ranked l ON l.trade_id = f.trade_id AND l.last_rn = 1
JOIN versions v ON v.trade_id = f.trade_id
WHERE f.first_rn = 1 AND v.versions >= 2
