-- needs: fill_forward_backward
-- Holdout m = ceil(0.3 n) in floating point; its last ceil(m / 2) rows are test, the rest validation.
SELECT *, CASE WHEN pos > n - ceil(ceil(CAST(0.3 AS DOUBLE) * n) / 2.0) THEN 'test'
               WHEN pos > n - ceil(CAST(0.3 AS DOUBLE) * n) THEN 'validation' ELSE 'train' END AS split
FROM (SELECT *, count(*) OVER (PARTITION BY location_key) AS n,
             row_number() OVER (PARTITION BY location_key ORDER BY date) AS pos
      FROM fill_forward_backward)
