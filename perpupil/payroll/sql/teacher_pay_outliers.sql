-- Teachers with implausible instructional compensation.
SELECT district_id, school_year, teacher_id, teacher_name, total_instcomp, total_comp,
       if(total_instcomp < 5000, 'low', 'high') AS side
FROM teacher_pay_profile
WHERE total_instcomp != 0 AND total_instcomp NOT BETWEEN 5000 AND 100000
