-- Raw rows breaking key, reference, repetition and time rules, one row per (table, rule).
WITH
info_keys AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info),
reg_keys AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_registration),
lengths AS (SELECT code_module, code_presentation, max(module_presentation_length) AS len FROM courses GROUP BY 1, 2),
withdrawals AS (
    SELECT code_module, code_presentation, id_student, max(date_unregistration) AS unreg
    FROM student_registration WHERE date_unregistration IS NOT NULL GROUP BY 1, 2, 3
),
deadlines AS (SELECT DISTINCT id_assessment, code_module, code_presentation, date AS deadline FROM assessments),
known_subs AS (
    SELECT s.*, d.code_module, d.code_presentation, d.deadline
    FROM student_assessment s JOIN deadlines d ON s.id_assessment = d.id_assessment
)
SELECT 'student_vle' AS table_name, 'unknown_site' AS rule, CAST(count(*) AS BIGINT) AS failing_rows
FROM student_vle c
WHERE NOT EXISTS (SELECT 1 FROM vle v WHERE v.code_module = c.code_module
                  AND v.code_presentation = c.code_presentation AND v.id_site = c.id_site)
UNION ALL
SELECT 'student_vle', 'unknown_enrolment', count(*)
FROM student_vle c
WHERE NOT EXISTS (SELECT 1 FROM info_keys k WHERE k.code_module = c.code_module
                  AND k.code_presentation = c.code_presentation AND k.id_student = c.id_student)
UNION ALL
SELECT 'student_vle', 'after_presentation_end', count(*)
FROM student_vle c JOIN lengths l ON c.code_module = l.code_module AND c.code_presentation = l.code_presentation
WHERE c.date > l.len
UNION ALL
SELECT 'student_vle', 'after_withdrawal', count(*)
FROM student_vle c JOIN withdrawals w
  ON c.code_module = w.code_module AND c.code_presentation = w.code_presentation AND c.id_student = w.id_student
WHERE c.date > w.unreg
UNION ALL
SELECT 'student_vle', 'repeated_row', (SELECT count(*) FROM student_vle) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_vle))
UNION ALL
SELECT 'student_info', 'repeated_row', (SELECT count(*) FROM student_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_info))
UNION ALL
SELECT 'student_info', 'null_imd_band', count(*) FROM student_info WHERE imd_band IS NULL
UNION ALL
SELECT 'student_info', 'no_registration', count(*)
FROM student_info i
WHERE NOT EXISTS (SELECT 1 FROM reg_keys k WHERE k.code_module = i.code_module
                  AND k.code_presentation = i.code_presentation AND k.id_student = i.id_student)
UNION ALL
SELECT 'student_registration', 'unknown_enrolment', count(*)
FROM student_registration r
WHERE NOT EXISTS (SELECT 1 FROM info_keys k WHERE k.code_module = r.code_module
                  AND k.code_presentation = r.code_presentation AND k.id_student = r.id_student)
UNION ALL
SELECT 'student_assessment', 'unknown_assessment', count(*)
FROM student_assessment s
WHERE NOT EXISTS (SELECT 1 FROM assessments a WHERE a.id_assessment = s.id_assessment)
UNION ALL
SELECT 'student_assessment', 'unknown_enrolment', count(*)
FROM known_subs s
WHERE NOT EXISTS (SELECT 1 FROM info_keys k WHERE k.code_module = s.code_module
                  AND k.code_presentation = s.code_presentation AND k.id_student = s.id_student)
UNION ALL
SELECT 'student_assessment', 'late_submission', count(*)
FROM known_subs WHERE deadline IS NOT NULL AND date_submitted > deadline
