-- needs: scored_test_months, threshold_sweep
SELECT model,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       auc,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END >= 0.85 AS meets_target
FROM (
    SELECT 'model' AS model, count(*) AS n,
           CAST(count_if(label = 1 AND coalesce(probability >= b.t, false)) AS DOUBLE) AS tp,
           CAST(count_if(label = 0 AND coalesce(probability >= b.t, false)) AS DOUBLE) AS fp,
           CAST(count_if(label = 1 AND NOT coalesce(probability >= b.t, false)) AS DOUBLE) AS fn,
           CAST(count_if(label = 0 AND NOT coalesce(probability >= b.t, false)) AS DOUBLE) AS tn,
           (SELECT CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(pos * (n - cum_neg) + 0.5 * pos * neg) / (max(p) * max(n)) END
            FROM (SELECT count_if(label = 1) AS pos, count_if(label = 0) AS neg,
                         sum(count_if(label = 0)) OVER (ORDER BY probability DESC) AS cum_neg,
                         sum(count_if(label = 1)) OVER () AS p, sum(count_if(label = 0)) OVER () AS n
                  FROM scored_test_months WHERE split = 'test' AND probability IS NOT NULL GROUP BY probability)) AS auc
    FROM scored_test_months CROSS JOIN (SELECT threshold AS t FROM threshold_sweep WHERE best) b
    WHERE split = 'test'
    UNION ALL
    SELECT 'baseline', count(*), 0.0, 0.0, CAST(count_if(label = 1) AS DOUBLE), CAST(count_if(label = 0) AS DOUBLE),
           CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0 THEN 0.5 END
    FROM scored_test_months WHERE split = 'test'
)
