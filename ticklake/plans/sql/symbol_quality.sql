SELECT symbol, count(*) AS trades,
       concat_ws(', ', CASE WHEN symbol = '' THEN 'empty' END,
                 CASE WHEN regexp_matches(symbol, '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'blanks' END,
                 CASE WHEN regexp_matches(symbol, '\p{Ll}') THEN 'lower_case' END,
                 CASE WHEN symbol NOT IN (SELECT symbol FROM listed_symbols WHERE symbol IS NOT NULL) THEN 'unlisted' END) AS problems
FROM silver_trades GROUP BY symbol
