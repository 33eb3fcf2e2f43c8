WITH earlier AS (
  SELECT *, CAST(round(price * 100) AS BIGINT) AS c,
         last_value(CASE exchange WHEN 'NYSE' THEN {'exchange': exchange, 'price': price, 'at': trade_timestamp} END IGNORE NULLS) OVER w AS nyse,
         last_value(CASE exchange WHEN 'NASDAQ' THEN {'exchange': exchange, 'price': price, 'at': trade_timestamp} END IGNORE NULLS) OVER w AS nasdaq,
         last_value(CASE exchange WHEN 'BINANCE' THEN {'exchange': exchange, 'price': price, 'at': trade_timestamp} END IGNORE NULLS) OVER w AS binance
  FROM silver_trades
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_timestamp, kafka_timestamp, "partition", "offset", trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), alternatives AS (
  SELECT trade_id, side, unnest([nyse, nasdaq, binance]) AS other, exchange FROM earlier
), best AS (
  SELECT trade_id, other FROM alternatives WHERE other IS NOT NULL AND other.exchange <> exchange
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY CASE side WHEN 'BUY' THEN other.price ELSE -other.price END, other.exchange) = 1
)
SELECT trade_id, trader_id, symbol, exchange, side, price, quantity, other.exchange AS best_exchange, other.price AS best_price, other.at AS best_traded_at,
       CAST((CASE side WHEN 'BUY' THEN 1 ELSE -1 END) * (c - CAST(round(other.price * 100) AS BIGINT)) * quantity AS DOUBLE) / 100 AS cost
FROM earlier LEFT JOIN best USING (trade_id)
