-- Each missing result taken from the student's nearest earlier row of the year, else the nearest later one.
WITH results AS (
    SELECT row_id, district_id, school_year, student_id, p.lprof, p.mprof, p.sprof, lprof_l, mprof_l, sprof_l,
           lscore, mscore, sscore, lsgp, msgp, ssgp, sgp_mean, sgp
    FROM proficiency_and_growth_labels p JOIN class_file USING (row_id)
)
SELECT row_id, district_id, school_year, student_id,
       coalesce(last_value(COLUMNS('.*(?:prof|score|sgp).*') IGNORE NULLS) OVER down,
                last_value(COLUMNS('.*(?:prof|score|sgp).*') IGNORE NULLS) OVER up) AS "\0"
FROM results
WINDOW down AS (PARTITION BY district_id, school_year, student_id ORDER BY row_id),
       up AS (PARTITION BY district_id, school_year, student_id ORDER BY row_id DESC)
