-- needs: clean_case_records, load_disaster_events
SELECT disaster_type, disease, CAST(week AS INTEGER) AS week, events, mean_cases,
       mean_cases / nullif(avg(mean_cases) FILTER (week < 0) OVER (PARTITION BY disaster_type, disease), 0) AS ratio
FROM (
    SELECT w.disaster_type, d.disease, w.week, count(DISTINCT w.event_id) AS events,
           coalesce(sum(c.cases), 0) / count(DISTINCT w.event_id) AS mean_cases
    FROM (SELECT e.*, k.week, CAST(e.event_date + CAST(7 * k.week AS INTEGER) AS DATE) AS start
          FROM load_disaster_events e CROSS JOIN (SELECT unnest(range(-4, 13)) AS week) k
          WHERE e.location_key IN (SELECT location_key FROM clean_case_records)) w
    CROSS JOIN (SELECT DISTINCT disease FROM clean_case_records) d
    LEFT JOIN clean_case_records c
        ON c.location_key = w.location_key AND c.disease = d.disease AND c.report_date BETWEEN w.start AND w.start + 6
    WHERE w.start >= (SELECT min(report_date) FROM clean_case_records)
      AND w.start + 6 <= (SELECT max(report_date) FROM clean_case_records)
    GROUP BY ALL
)
