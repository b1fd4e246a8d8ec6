-- needs: risk_matrix
SELECT * FROM risk_matrix
