-- needs: dated_case_counts
-- Growth of a disease's counts from delay d to d + 1, over the months that have seen both.
SELECT c.disease, d.d, CASE WHEN coalesce(sum(cases) FILTER (delay <= d.d), 0) = 0 THEN 1.0
                            ELSE sum(cases) FILTER (delay <= d.d + 1) / sum(cases) FILTER (delay <= d.d) END AS growth
FROM (SELECT disease, m, delay, last, CAST(sum(cases) AS DOUBLE) AS cases FROM dated_case_counts GROUP BY ALL) c
JOIN (SELECT unnest(range(0, 1200)) AS d) d ON c.m + d.d + 1 <= c.last
GROUP BY c.disease, d.d
