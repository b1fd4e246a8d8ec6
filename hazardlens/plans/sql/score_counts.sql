-- needs: test_months
SELECT probability AS threshold, count_if(label = 1) AS pos, count_if(label = 0) AS neg,
       sum(count_if(label = 1)) OVER (ORDER BY probability DESC) AS cum_pos,
       sum(count_if(label = 0)) OVER (ORDER BY probability DESC) AS cum_neg,
       sum(count_if(label = 1)) OVER () AS p, sum(count_if(label = 0)) OVER () AS n
FROM test_months WHERE probability IS NOT NULL GROUP BY probability
