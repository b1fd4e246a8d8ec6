-- needs: test_months
SELECT CAST(label - prediction AS INTEGER) AS error, count(*) AS n FROM test_months GROUP BY 1
