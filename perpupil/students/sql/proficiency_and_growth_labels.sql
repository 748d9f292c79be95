-- Worded test levels, the growth score of the row's subject, and class means where they are sound.
WITH levelled AS (
    SELECT * REPLACE (round_even(lprof, 0) AS lprof, round_even(mprof, 0) AS mprof, round_even(sprof, 0) AS sprof),
           MAP {1: 'Below Proficient', 2: 'Approaching Proficient', 3: 'Proficient', 4: 'Highly Proficient'} AS wording,
           round_even((sgp_mean::VARCHAR::DECIMAL(34,18) * 100)::DOUBLE, 0) / 100 AS overall
    FROM school_age_rows
)
SELECT row_id, lprof, mprof, sprof,
       if(lprof IS NULL, 'No Score', wording[lprof::INT]) AS lprof_l,
       if(mprof IS NULL, 'No Score', wording[mprof::INT]) AS mprof_l,
       if(sprof IS NULL, 'No Score', wording[sprof::INT]) AS sprof_l,
       CASE WHEN subject = 'Language Arts' THEN lsgp WHEN subject = 'Mathematics' THEN msgp WHEN subject = 'Science' THEN ssgp
            WHEN coalesce(lsgp, msgp, ssgp) IS NULL THEN overall END AS sgp,
       if(lab_mean_l != 'Insufficient Data', mean_l, NULL) AS mean_l,
       if(lab_mean_m != 'Insufficient Data', mean_m, NULL) AS mean_m,
       if(lab_mean_s != 'Insufficient Data', mean_s, NULL) AS mean_s
FROM levelled
