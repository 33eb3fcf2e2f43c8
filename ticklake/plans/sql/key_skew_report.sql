WITH msgs AS (
  SELECT * FROM trade_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), per_key AS (
  SELECT "key", count(*) AS messages FROM msgs GROUP BY "key"
), ranked AS (
  SELECT *, rank() OVER (ORDER BY messages DESC) AS rnk FROM per_key
)
SELECT decode("key") AS "key", CAST(messages AS BIGINT) AS messages,
       messages / (SELECT count(*) FROM msgs) AS share, CAST(rnk AS INTEGER) AS "rank"
FROM ranked WHERE rnk <= 10
