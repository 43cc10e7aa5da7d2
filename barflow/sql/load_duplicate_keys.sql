SELECT load_id, ticker, date, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (loaded_at, coalesce(CAST(open AS VARCHAR), '~'), coalesce(CAST(high AS VARCHAR), '~'),
                       coalesce(CAST(low AS VARCHAR), '~'), coalesce(CAST(close AS VARCHAR), '~'),
                       coalesce(CAST(volume AS VARCHAR), '~'))) = 1 AS identical
FROM bar_loads
GROUP BY load_id, ticker, date
HAVING count(*) >= 2
