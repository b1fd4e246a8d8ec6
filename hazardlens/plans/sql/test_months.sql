-- needs: scored_test_months
SELECT * FROM scored_test_months WHERE split = 'test'
