-- Mean utilization by year, class and month.
SELECT left(month, 4)::INT AS year, vehicle_class,
    avg(pct) FILTER (m = 1) AS m01, avg(pct) FILTER (m = 2) AS m02, avg(pct) FILTER (m = 3) AS m03,
    avg(pct) FILTER (m = 4) AS m04, avg(pct) FILTER (m = 5) AS m05, avg(pct) FILTER (m = 6) AS m06,
    avg(pct) FILTER (m = 7) AS m07, avg(pct) FILTER (m = 8) AS m08, avg(pct) FILTER (m = 9) AS m09,
    avg(pct) FILTER (m = 10) AS m10, avg(pct) FILTER (m = 11) AS m11, avg(pct) FILTER (m = 12) AS m12
FROM (SELECT *, right(month, 2)::INT AS m, utilization_pct AS pct FROM monthly_utilization)
GROUP BY ALL
