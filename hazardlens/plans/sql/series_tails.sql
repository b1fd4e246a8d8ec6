-- needs: fill_forward_backward
-- Each county's rows numbered from the newest (rd = 1), with m = min(12, n) and its last date.
SELECT *, least(12, count(*) OVER (PARTITION BY location_key)) AS m,
       max(date) OVER (PARTITION BY location_key) AS last_date,
       row_number() OVER (PARTITION BY location_key ORDER BY date DESC) AS rd
FROM fill_forward_backward
