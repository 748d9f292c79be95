-- The cost of a seat in each course, in the district and in the state.
WITH courses AS (
    SELECT j.district_id, j.school_year, core_code, count(DISTINCT j.class_id) AS classes, count(*) AS seats,
           coalesce(sum(teacher_pay), 0) AS teacher_pay, sum(course_subject_expense) AS course_expense
    FROM student_allocation_job j JOIN class_file USING (row_id)
    GROUP BY ALL
)
SELECT *, (teacher_pay + course_expense) / seats AS cost_per_seat,
       sum(teacher_pay + course_expense) OVER w / sum(seats) OVER w AS state_cost_per_seat
FROM courses
WINDOW w AS (PARTITION BY school_year, core_code)
