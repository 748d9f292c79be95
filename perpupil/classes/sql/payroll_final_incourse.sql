-- Pay stays instructional only if its teacher is not excluded and has a school-age class that draws pay.
WITH teaching AS (
    SELECT DISTINCT district_id, school_year AS fiscal_year, teacher_id, true AS teaches
    FROM school_age_rows JOIN teacher_pay_after_exclusions USING (district_id, school_year, teacher_id)
    WHERE inex_class = 1 AND NOT excluded
)
SELECT line_id, district_id, fiscal_year, employee_id, teacher_id, name, description,
       u_fund, u_location, u_program, u_function, u_object, amount AS total, if(teaches, incourse, 0) AS incourse
FROM payroll_job_with_ids LEFT JOIN teaching USING (district_id, fiscal_year, teacher_id)
