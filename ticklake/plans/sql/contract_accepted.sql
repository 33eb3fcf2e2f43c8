WITH drafts AS (
  SELECT draft_id, drafted_at, payload,
         coalesce(json_valid(payload), false) AND CASE WHEN coalesce(json_valid(payload), false)
                                                       THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM trade_drafts
), kinds AS (
  SELECT *,
         CASE WHEN is_object THEN json_type(payload, '$.trade_id') END AS k_trade_id,
         CASE WHEN is_object THEN json_type(payload, '$.symbol') END AS k_symbol,
         CASE WHEN is_object THEN json_type(payload, '$.price') END AS k_price,
         CASE WHEN is_object THEN json_type(payload, '$.trader_id') END AS k_trader_id,
         CASE WHEN is_object THEN json_type(payload, '$.quantity') END AS k_quantity,
         CASE WHEN is_object THEN json_type(payload, '$.trade_timestamp') END AS k_trade_timestamp,
         CASE WHEN is_object THEN json_type(payload, '$.ingestion_timestamp') END AS k_ingestion_timestamp,
         CASE WHEN is_object THEN json_type(payload, '$.exchange') END AS k_exchange,
         CASE WHEN is_object THEN json_type(payload, '$.side') END AS k_side,
         CASE WHEN is_object THEN json_type(payload, '$.broker') END AS k_broker,
         CASE WHEN is_object THEN json_type(payload, '$.metadata') END AS k_metadata,
         CASE WHEN is_object THEN json_type(payload, '$.metadata.source') END AS k_source,
         CASE WHEN is_object THEN json_type(payload, '$.metadata.version') END AS k_version,
         CASE WHEN is_object THEN json_extract_string(payload, '$.quantity') END AS t_quantity,
         CASE WHEN is_object THEN json_extract_string(payload, '$.metadata.version') END AS t_version,
         CASE WHEN is_object THEN json_extract_string(payload, '$.exchange') END AS t_exchange,
         CASE WHEN is_object THEN json_extract_string(payload, '$.side') END AS t_side
  FROM drafts
), problems AS (
  SELECT *,
         CASE WHEN k_trade_id IS NULL THEN 'absent' WHEN k_trade_id = 'NULL' THEN 'null'
              WHEN k_trade_id <> 'VARCHAR' THEN 'wrong_type' END AS p_trade_id,
         CASE WHEN k_symbol IS NULL THEN 'absent' WHEN k_symbol = 'NULL' THEN 'null'
              WHEN k_symbol <> 'VARCHAR' THEN 'wrong_type' END AS p_symbol,
         CASE WHEN k_price IS NULL THEN 'absent' WHEN k_price = 'NULL' THEN 'null'
              WHEN k_price NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type' END AS p_price,
         CASE WHEN k_trader_id IS NULL THEN NULL WHEN k_trader_id = 'NULL' THEN 'null'
              WHEN k_trader_id <> 'VARCHAR' THEN 'wrong_type' END AS p_trader_id,
         CASE WHEN k_quantity IS NULL OR k_quantity = 'NULL' THEN NULL
              WHEN k_quantity NOT IN ('BIGINT', 'UBIGINT')
                   OR NOT coalesce(TRY_CAST(t_quantity AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
              THEN 'wrong_type' END AS p_quantity,
         CASE WHEN k_trade_timestamp IS NULL THEN 'absent' WHEN k_trade_timestamp = 'NULL' THEN 'null'
              WHEN k_trade_timestamp <> 'VARCHAR' THEN 'wrong_type' END AS p_trade_timestamp,
         CASE WHEN k_ingestion_timestamp IS NULL THEN 'absent' WHEN k_ingestion_timestamp = 'NULL' THEN 'null'
              WHEN k_ingestion_timestamp <> 'VARCHAR' THEN 'wrong_type' END AS p_ingestion_timestamp,
         CASE WHEN k_exchange IS NULL THEN NULL WHEN k_exchange = 'NULL' THEN 'null'
              WHEN k_exchange <> 'VARCHAR' OR t_exchange NOT IN ('NYSE', 'NASDAQ', 'BINANCE', 'UNKNOWN') THEN 'bad_symbol' END AS p_exchange,
         CASE WHEN k_side IS NULL THEN NULL WHEN k_side = 'NULL' THEN 'null'
              WHEN k_side <> 'VARCHAR' OR t_side NOT IN ('BUY', 'SELL', 'UNKNOWN') THEN 'bad_symbol' END AS p_side,
         CASE WHEN k_broker IS NULL OR k_broker = 'NULL' THEN NULL
              WHEN k_broker <> 'VARCHAR' THEN 'wrong_type' END AS p_broker,
         CASE WHEN k_metadata IS NULL THEN 'absent' WHEN k_metadata = 'NULL' THEN 'null'
              WHEN k_metadata <> 'OBJECT' THEN 'wrong_type'
              WHEN k_source = 'NULL' THEN 'null'
              WHEN k_source IS NOT NULL AND k_source <> 'VARCHAR' THEN 'wrong_type'
              WHEN k_version = 'NULL' THEN 'null'
              WHEN k_version IS NOT NULL AND (k_version NOT IN ('BIGINT', 'UBIGINT')
                   OR NOT coalesce(TRY_CAST(t_version AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false))
              THEN 'wrong_type' END AS p_metadata
  FROM kinds
), verdicts AS (
  SELECT *,
         CASE WHEN NOT is_object THEN '(payload)'
              WHEN p_trade_id IS NOT NULL THEN 'trade_id' WHEN p_symbol IS NOT NULL THEN 'symbol'
              WHEN p_price IS NOT NULL THEN 'price' WHEN p_trader_id IS NOT NULL THEN 'trader_id'
              WHEN p_quantity IS NOT NULL THEN 'quantity' WHEN p_trade_timestamp IS NOT NULL THEN 'trade_timestamp'
              WHEN p_ingestion_timestamp IS NOT NULL THEN 'ingestion_timestamp'
              WHEN p_exchange IS NOT NULL THEN 'exchange' WHEN p_side IS NOT NULL THEN 'side'
              WHEN p_broker IS NOT NULL THEN 'broker' WHEN p_metadata IS NOT NULL THEN 'metadata' END AS field,
         CASE WHEN NOT is_object THEN 'unparsable'
              ELSE coalesce(p_trade_id, p_symbol, p_price, p_trader_id, p_quantity, p_trade_timestamp,
                            p_ingestion_timestamp, p_exchange, p_side, p_broker, p_metadata) END AS problem
  FROM problems
)
SELECT draft_id,
       json_extract_string(payload, '$.trade_id') AS trade_id,
       json_extract_string(payload, '$.symbol') AS symbol,
       CAST(json_extract(payload, '$.price') AS DOUBLE) AS price,
       CASE WHEN k_trader_id IS NULL THEN 'null' ELSE json_extract_string(payload, '$.trader_id') END AS trader_id,
       CASE WHEN k_quantity IS NULL OR k_quantity = 'NULL' THEN NULL ELSE CAST(t_quantity AS INTEGER) END AS quantity,
       json_extract_string(payload, '$.trade_timestamp') AS trade_timestamp,
       json_extract_string(payload, '$.ingestion_timestamp') AS ingestion_timestamp,
       coalesce(t_exchange, 'UNKNOWN') AS exchange,
       coalesce(t_side, 'UNKNOWN') AS side,
       CASE WHEN k_broker IS NULL OR k_broker = 'NULL' THEN NULL ELSE json_extract_string(payload, '$.broker') END AS broker,
       CASE WHEN k_source IS NULL THEN 'producer' ELSE json_extract_string(payload, '$.metadata.source') END AS source,
       CASE WHEN k_version IS NULL THEN 1 ELSE CAST(t_version AS INTEGER) END AS version
FROM verdicts WHERE problem IS NULL
