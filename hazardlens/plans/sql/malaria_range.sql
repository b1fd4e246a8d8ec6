-- needs: fill_forward_backward
SELECT min(malaria_cases) AS lo, max(malaria_cases) AS hi FROM fill_forward_backward
