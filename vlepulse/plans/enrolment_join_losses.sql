-- Distinct student_info enrolments missing from the master table, and why.
WITH typed AS (
    SELECT c.code_module, c.code_presentation, c.id_student, c.date, c.sum_click, v.activity_type
    FROM student_vle c
    JOIN vle v
      ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation AND c.id_site = v.id_site
),
info AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info),
reg AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_registration),
active AS (SELECT DISTINCT code_module, code_presentation, id_student FROM typed)
SELECT i.code_module, i.code_presentation, i.id_student,
    CASE WHEN r.id_student IS NULL THEN 'no_registration' ELSE 'no_clicks' END AS reason
FROM info i
LEFT JOIN reg r
  ON i.code_module = r.code_module AND i.code_presentation = r.code_presentation AND i.id_student = r.id_student
LEFT JOIN active a
  ON i.code_module = a.code_module AND i.code_presentation = a.code_presentation AND i.id_student = a.id_student
WHERE r.id_student IS NULL OR a.id_student IS NULL
