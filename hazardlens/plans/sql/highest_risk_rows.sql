-- needs: scored_test_months
SELECT location_key, date, probability FROM scored_test_months WHERE probability IS NOT NULL
ORDER BY probability DESC, location_key, date LIMIT 1
