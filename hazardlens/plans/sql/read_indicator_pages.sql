SELECT page_id, indicator, fetched_at, CAST(pos AS INTEGER) AS position, rec.spatial_code, rec.period,
       rec.numeric_value, rec.display_value, rec.sex
FROM (SELECT page_id, indicator, fetched_at, unnest(value) AS rec, unnest(range(len(value))) AS pos
      FROM indicator_pages WHERE value IS NOT NULL AND len(value) > 0)
