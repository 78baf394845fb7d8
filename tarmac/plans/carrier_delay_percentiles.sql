-- Exact 95th percentile of arrival delay and late share per airline.
SELECT airline_id, count(*) AS num_flights,
       quantile_cont(arr_delay, 0.95) AS p95_delay,
       avg(CASE WHEN arr_delay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM flights WHERE NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL
GROUP BY airline_id
