-- Per enrolment and activity type (any type): log rows, distinct days, clicks and mean clicks per row.
WITH typed AS (
    SELECT c.code_module, c.code_presentation, c.id_student, c.date, c.sum_click, v.activity_type
    FROM student_vle c
    JOIN vle v
      ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation AND c.id_site = v.id_site
)
SELECT code_module, code_presentation, id_student, activity_type,
    count(*) AS n_rows,
    count(DISTINCT date) AS n_days,
    CAST(sum(sum_click) AS BIGINT) AS total_clicks,
    sum(sum_click) / count(*) AS avg_sum_clicks
FROM typed
GROUP BY code_module, code_presentation, id_student, activity_type
