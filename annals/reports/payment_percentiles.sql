SELECT year, nature_of_payment, n AS payments, rising[1] AS min_amount,
       rising[(25 * n + 99) // 100] AS p25, rising[(50 * n + 99) // 100] AS p50,
       rising[(75 * n + 99) // 100] AS p75, rising[(90 * n + 99) // 100] AS p90,
       rising[(99 * n + 99) // 100] AS p99, rising[n] AS max_amount
FROM (SELECT year, nature_of_payment, count(*) AS n, list(amount ORDER BY amount) AS rising
      FROM general WHERE amount IS NOT NULL GROUP BY ALL)
