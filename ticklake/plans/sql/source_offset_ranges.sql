SELECT topic, "partition", CAST(count(DISTINCT "offset") AS BIGINT) AS messages, CAST(count(*) AS BIGINT) AS landings,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM trade_messages GROUP BY topic, "partition"
