-- Spending per student at each school, against the district and the year before.
WITH schools AS (
    SELECT district_id, school_year, school_number, count(DISTINCT student_id) AS students,
           sum(total_expense_c) AS total_expense, coalesce(sum(teacher_pay), 0) AS teacher_pay,
           total_expense / students AS per_student
    FROM student_allocation_job
    WHERE student_id IS NOT NULL
    GROUP BY district_id, school_year, school_number
), whole AS (
    SELECT district_id, school_year, avg(spent) AS per_student FROM student_years GROUP BY ALL
)
SELECT s.*, s.per_student / nullif(whole.per_student, 0) AS district_ratio, p.per_student AS previous_per_student
FROM schools s
JOIN whole USING (district_id, school_year)
LEFT JOIN schools p ON p.district_id = s.district_id AND p.school_number = s.school_number AND p.school_year = s.school_year - 1
