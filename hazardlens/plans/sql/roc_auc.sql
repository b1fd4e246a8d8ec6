-- needs: score_counts
SELECT CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(pos * (n - cum_neg) + 0.5 * pos * neg) / (max(p) * max(n)) END
           AS auc
FROM score_counts
