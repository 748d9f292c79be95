-- The class file without pre-school rows.
SELECT * FROM class_file WHERE grade_level IS DISTINCT FROM -1
