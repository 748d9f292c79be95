-- Each class's growth in the test of its commonest subject, and the cost of a seat.
WITH scored AS (
    SELECT l.*, CASE WHEN subject_of_class = 'Language Arts' THEN lsgp WHEN subject_of_class = 'Mathematics' THEN msgp
                     WHEN subject_of_class = 'Science' THEN ssgp
                     WHEN coalesce(lsgp, msgp, ssgp) IS NULL
                     THEN round_even((sgp_mean::VARCHAR::DECIMAL(34,18) * 100)::DOUBLE, 0) / 100 END AS score
    FROM labelled_class_rows l JOIN class_file USING (row_id)
)
SELECT district_id, school_year, class_id, subject_of_class, count(*) AS seats, count(score) AS scored_seats,
       avg(score) AS mean_growth, median(score) AS median_growth, sum(all_nocd) / count(*) AS cost_per_seat
FROM scored GROUP BY ALL
