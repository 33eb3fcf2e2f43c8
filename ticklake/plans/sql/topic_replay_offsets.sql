WITH starts AS (
  SELECT topic, "partition", coalesce(min("offset") FILTER (timestamp >= TIMESTAMPTZ '2025-06-05 00:00:00+00'), -1) AS start_offset
  FROM trade_messages GROUP BY topic, "partition"
)
SELECT s.topic, s."partition", s.start_offset,
       count(DISTINCT m."offset") FILTER (s.start_offset >= 0 AND m."offset" >= s.start_offset) AS messages
FROM starts s JOIN trade_messages m ON m.topic = s.topic AND m."partition" = s."partition"
GROUP BY ALL
