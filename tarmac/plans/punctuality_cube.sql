-- Totals by time, airline and states, with all subtotals; a null column is totalled over.
WITH states AS (
  SELECT airport_seq_id, state_code FROM airports
  QUALIFY row_number() OVER (PARTITION BY airport_seq_id ORDER BY line_no DESC) = 1
), placed AS (
  SELECT f.year, f.month, f.airline_id, coalesce(o.state_code, '(none)') AS origin_state,
         coalesce(d.state_code, '(none)') AS dest_state, f.cancelled, f.diverted, f.arr_delay
  FROM flights f LEFT JOIN states o ON o.airport_seq_id = f.origin_airport_seq_id
  LEFT JOIN states d ON d.airport_seq_id = f.dest_airport_seq_id
)
SELECT year, month, airline_id, origin_state, dest_state, count(*) AS scheduled,
       count(*) FILTER (cancelled) AS cancelled,
       count(*) FILTER (diverted AND NOT cancelled) AS diverted,
       count(arr_delay) FILTER (NOT cancelled AND NOT diverted) AS arrivals,
       coalesce(sum(arr_delay) FILTER (NOT cancelled AND NOT diverted), 0)::BIGINT AS delay_sum,
       count(*) FILTER (NOT cancelled AND NOT diverted AND arr_delay >= 15) AS late
FROM placed
GROUP BY GROUPING SETS ((year, month), (year), ()), CUBE (airline_id, origin_state, dest_state)
HAVING count(*) > 0
