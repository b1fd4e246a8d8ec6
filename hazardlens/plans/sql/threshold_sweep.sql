-- needs: scored_test_months
SELECT i, threshold, f1, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best FROM (
    SELECT CAST(g.i AS INTEGER) AS i, g.t AS threshold,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
    FROM (SELECT i, CAST(0.1 AS DOUBLE) + i * CAST(0.8 AS DOUBLE) / CAST(19 AS DOUBLE) AS t FROM range(20) AS r(i)) g,
    LATERAL (SELECT count_if(label = 1 AND coalesce(probability >= g.t, false)) AS tp,
                    count_if(label = 0 AND coalesce(probability >= g.t, false)) AS fp,
                    count_if(label = 1 AND NOT coalesce(probability >= g.t, false)) AS fn
             FROM scored_test_months WHERE split = 'validation')
)
