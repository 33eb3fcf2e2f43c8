SELECT DATE '1970-01-01' + CAST(epoch_us(trade_timestamp) // 86400000000 AS INTEGER) AS day,
       trader_id,
       CAST(count(*) AS BIGINT) AS trades,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0) AS BIGINT) AS bought_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0) AS BIGINT) AS sold_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0)
            - coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0) AS BIGINT) AS net_quantity,
       CAST(sum(CAST(round(price * 100) AS BIGINT) * quantity) AS DOUBLE) / 100 AS traded_value
FROM silver_trades
GROUP BY ALL
