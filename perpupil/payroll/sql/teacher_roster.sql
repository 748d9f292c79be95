-- The teachers who have a class that draws teacher pay.
SELECT DISTINCT district_id, school_year, teacher_id FROM class_file WHERE inex_class = 1 AND teacher_id IS NOT NULL
