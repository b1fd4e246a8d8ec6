-- needs: outbreak_labels
SELECT split, label, count(*) AS n FROM outbreak_labels GROUP BY split, label
