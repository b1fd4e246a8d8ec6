-- needs: clean_case_records
SELECT location_key, disease, cases, year(report_date) * 12 + month(report_date) AS m,
       greatest(year(received_at) * 12 + month(received_at) - year(report_date) * 12 - month(report_date), 0) AS delay,
       max(year(report_date) * 12 + month(report_date)) OVER () AS last
FROM clean_case_records
