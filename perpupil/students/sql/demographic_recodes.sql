-- Student flags and codes in the words of the published database.
SELECT row_id,
       if(ell_status = 'Y', '', 'Not ') || 'ELL' AS ell_status,
       if(special_ed = 'Y', '', 'Not ') || 'Special Ed' AS special_ed,
       if(low_income = 1, '', 'Not ') || 'Low Income' AS low_income,
       CASE WHEN migrant = 1 THEN '' WHEN migrant != 1 THEN 'Not ' END || 'Migrant' AS migrant,
       CASE WHEN mobile = 1 THEN '' WHEN mobile != 1 THEN 'Not ' END || 'Mobile' AS mobile,
       if(coalesce(chronically_absent, 0) = 0, 'Not ', '') || 'Chronically Absent' AS chronically_absent,
       if(r.homeless IS NULL, 'Not Homeless', MAP {
           0: 'Not homeless',
           1: 'With another family member because of loss of housing or economic hardship',
           2: 'In a motel or hotel',
           3: 'In a shelter (emergency, transitional, or domestic violence)',
           4: 'In a car, park, campground, or public place',
           5: 'Somewhere without adequate facilities (running water, heat, electricity)'}[r.homeless]) AS homeless,
       if(coalesce(r.homeless, 0) = 0, 'Not ', '') || 'Homeless' AS homeless_yn,
       if(title_i = 1, 1, 0) AS title_i
FROM school_age_rows r
