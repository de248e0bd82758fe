-- Per site of the click log: rows, clicks, distinct students and days, with the site's type.
SELECT c.id_site, min(v.activity_type) AS activity_type,
    count(*) AS n_rows,
    CAST(sum(c.sum_click) AS BIGINT) AS total_clicks,
    count(DISTINCT c.id_student) AS n_students,
    count(DISTINCT c.date) AS n_days
FROM student_vle c
LEFT JOIN vle v ON c.id_site = v.id_site
GROUP BY c.id_site
