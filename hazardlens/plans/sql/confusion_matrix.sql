-- needs: test_months
SELECT g.label, g.prediction, count(t.label) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS g(label, prediction)
LEFT JOIN test_months t ON t.label = g.label AND t.prediction = g.prediction
GROUP BY g.label, g.prediction
