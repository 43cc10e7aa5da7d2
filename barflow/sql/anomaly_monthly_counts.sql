-- uses: anomalies_table
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, anomaly_type, CAST(count(*) AS BIGINT) AS anomalies
FROM anomalies_table
GROUP BY ALL
