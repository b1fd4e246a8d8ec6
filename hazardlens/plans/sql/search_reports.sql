-- needs: apply_status_updates
-- Terms 'river' and 'water' in any of five text fields (any case), severity exactly 'high'.
SELECT CAST(row_number() OVER (ORDER BY s.created_at DESC, s.report_id DESC) AS BIGINT) AS rank,
       s.report_id, s.created_at
FROM apply_status_updates s
JOIN emergency_reports e USING (report_id)
WHERE s.severity = 'high'
  AND (contains(lower(coalesce(e.reporter_name, '')), 'river') OR contains(lower(coalesce(e.reporter_phone, '')), 'river')
       OR contains(lower(coalesce(e.county, '')), 'river') OR contains(lower(coalesce(e.location_detail, '')), 'river')
       OR contains(lower(coalesce(e.description, '')), 'river'))
  AND (contains(lower(coalesce(e.reporter_name, '')), 'water') OR contains(lower(coalesce(e.reporter_phone, '')), 'water')
       OR contains(lower(coalesce(e.county, '')), 'water') OR contains(lower(coalesce(e.location_detail, '')), 'water')
       OR contains(lower(coalesce(e.description, '')), 'water'))
