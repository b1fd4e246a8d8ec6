-- needs: test_months
SELECT n,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       coalesce(mae, 0.0) AS mae, coalesce(rmse, 0.0) AS rmse
FROM (SELECT count(*) AS n,
             CAST(count_if(label = 1 AND prediction = 1) AS DOUBLE) AS tp,
             CAST(count_if(label = 0 AND prediction = 1) AS DOUBLE) AS fp,
             CAST(count_if(label = 1 AND prediction = 0) AS DOUBLE) AS fn,
             CAST(count_if(label = 0 AND prediction = 0) AS DOUBLE) AS tn,
             avg(abs(label - prediction)) AS mae, sqrt(avg(pow(label - prediction, 2))) AS rmse
      FROM test_months)
