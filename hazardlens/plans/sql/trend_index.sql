-- needs: monthly_totals
SELECT month,
       (floor((CASE WHEN x.m > 0 THEN malaria * 100.0 / x.m ELSE 0.0 END) * 10 + 0.5 + 1e-9) / 10) AS malaria_index,
       (floor((CASE WHEN x.c > 0 THEN cholera * 100.0 / x.c ELSE 0.0 END) * 10 + 0.5 + 1e-9) / 10) AS cholera_index,
       (floor((CASE WHEN x.f > 0 THEN flood_severity * 100.0 / x.f ELSE 0.0 END) * 10 + 0.5 + 1e-9) / 10) AS flood_index
FROM monthly_totals
CROSS JOIN (SELECT max(malaria) AS m, max(cholera) AS c, max(flood_severity) AS f FROM monthly_totals) x
