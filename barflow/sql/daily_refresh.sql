-- uses: prices_table, returns_table, technicals_table, risk_table, summary_table, universe_correlation, anomalies_table
SELECT 'prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM prices_table
UNION ALL SELECT 'returns', count(*) FROM returns_table
UNION ALL SELECT 'technicals', count(*) FROM technicals_table
UNION ALL SELECT 'risk', count(*) FROM risk_table
UNION ALL SELECT 'summary', count(*) FROM summary_table
UNION ALL SELECT 'correlation', count(DISTINCT ticker_a) FROM universe_correlation
UNION ALL SELECT 'anomalies', count(*) FROM anomalies_table
