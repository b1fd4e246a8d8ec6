-- needs: score_counts
SELECT threshold, CASE WHEN n > 0 THEN cum_neg / n END AS fpr, CASE WHEN p > 0 THEN cum_pos / p END AS tpr
FROM score_counts
