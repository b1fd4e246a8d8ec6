-- needs: dated_case_counts, delay_growth
SELECT location_key, CAST(make_date(CAST((m - 1) // 12 AS BIGINT), CAST((m - 1) % 12 + 1 AS BIGINT), 1) AS DATE) AS month, c.disease,
       CAST(coalesce(sum(cases) FILTER (m + delay <= last), 0) AS BIGINT) AS reported,
       coalesce(sum(cases) FILTER (m + delay <= last), 0)
           * coalesce((SELECT product(g.growth) FROM delay_growth g WHERE g.disease = c.disease AND g.d >= c.last - c.m), 1) AS estimate,
       CAST(coalesce(sum(cases) FILTER (m + delay > last), 0) AS BIGINT) AS arrived_later
FROM dated_case_counts c
GROUP BY location_key, m, c.disease, last
