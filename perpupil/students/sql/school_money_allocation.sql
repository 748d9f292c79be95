-- Each seat's shares of its school's pools.
SELECT row_id, w.district_id, w.school_year, w.school_number, w.student_id, coalesce(sum(school_share), 0) AS school_amount,
       sum(if(subcode = 'N01', school_share, 0)) AS school_meals, sum(if(subcode = 'L99', school_share, 0)) AS school_supplies
FROM class_weights w LEFT JOIN seat_shares USING (row_id)
GROUP BY ALL
