-- Click rows whose (module, presentation, site) has no site row; nulls never match.
SELECT c.*
FROM student_vle c
WHERE NOT EXISTS (
    SELECT 1 FROM vle v
    WHERE v.code_module = c.code_module AND v.code_presentation = c.code_presentation AND v.id_site = c.id_site
)
