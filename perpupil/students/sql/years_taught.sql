-- Each district's first and last year with seats.
SELECT district_id, min(school_year) AS first_year, max(school_year) AS last_year FROM class_weights GROUP BY ALL
