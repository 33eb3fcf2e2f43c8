WITH lags AS (
  SELECT (epoch_us(kafka_timestamp) - epoch_us(trade_timestamp)) / 1e6 AS lag FROM silver_trades
), banded AS (
  SELECT lag, CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 10 THEN 'under_10s' WHEN lag < 120 THEN '10s_to_2m'
                   WHEN lag < 600 THEN '2m_to_10m' WHEN lag < 1800 THEN '10m_to_30m' ELSE 'over_30m' END AS band
  FROM lags
), bands(band, i) AS (
  VALUES ('ahead', 0), ('under_10s', 1), ('10s_to_2m', 2), ('2m_to_10m', 3), ('10m_to_30m', 4), ('over_30m', 5)
)
SELECT b.band, CAST(count(x.lag) AS BIGINT) AS trades,
       CASE WHEN (SELECT count(*) FROM silver_trades) > 0
            THEN count(x.lag) / (SELECT count(*) FROM silver_trades) ELSE 0.0 END AS share,
       CAST(max(x.lag) AS DOUBLE) AS max_lag_seconds
FROM bands b LEFT JOIN banded x ON x.band = b.band
GROUP BY b.band, b.i
