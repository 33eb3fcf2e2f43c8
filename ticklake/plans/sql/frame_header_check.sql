WITH msgs AS (
  SELECT * FROM trade_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), headers AS (
  SELECT topic, "partition", "offset",
         CASE WHEN octet_length("value") >= 1 THEN CAST(('0x' || substr(hex("value"), 1, 2)) AS INTEGER) END AS magic,
         CASE WHEN octet_length("value") >= 5 THEN CAST(('0x' || substr(hex("value"), 3, 8)) AS BIGINT) END AS unsigned_id,
         CASE WHEN octet_length("value") >= 5 THEN octet_length("value") - 5 END AS body_bytes
  FROM msgs
)
SELECT topic, "partition", "offset", magic,
       CAST(CASE WHEN unsigned_id >= 2147483648 THEN unsigned_id - 4294967296 ELSE unsigned_id END AS INTEGER) AS schema_id,
       CAST(body_bytes AS INTEGER) AS body_bytes,
       coalesce(CASE WHEN unsigned_id >= 2147483648 THEN unsigned_id - 4294967296 ELSE unsigned_id END
                IN (SELECT schema_id FROM trade_schemas), false) AS known_schema
FROM headers
