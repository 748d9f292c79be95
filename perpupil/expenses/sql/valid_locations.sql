-- The last crosswalk entry for each location.
SELECT district_id, repeat('0', greatest(3 - length(location_code), 0)) || location_code AS u_location, school, school_level, row_no
FROM location_crosswalk
QUALIFY row_no = max(row_no) OVER (PARTITION BY district_id, u_location)
