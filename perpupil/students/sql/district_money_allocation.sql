-- Each seat's shares of its district's pools.
SELECT row_id, w.district_id, w.school_year, w.school_number, w.student_id, coalesce(sum(district_share), 0) AS district_amount,
       sum(if(subcode = 'T01', district_share, 0)) AS district_transport,
       sum(if(subcode = 'U01', district_share, 0)) AS district_special_ed
FROM class_weights w LEFT JOIN seat_shares USING (row_id)
GROUP BY ALL
