WITH scanned AS (
  SELECT (epoch_us(max(trade_timestamp) OVER (ORDER BY kafka_timestamp, "partition", "offset", trade_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us(trade_timestamp)) / 1e6 AS behind
  FROM silver_trades
), delays(delay_minutes) AS (VALUES (1), (5), (10), (15), (30))
SELECT d.delay_minutes,
       CAST(count(s.behind) AS BIGINT) AS late_rows,
       CASE WHEN (SELECT count(*) FROM silver_trades) > 0
            THEN count(s.behind) / (SELECT count(*) FROM silver_trades) ELSE 0.0 END AS share,
       CAST(max(s.behind) AS DOUBLE) AS max_behind_seconds
FROM delays d LEFT JOIN scanned s ON s.behind >= d.delay_minutes * 60
GROUP BY d.delay_minutes
