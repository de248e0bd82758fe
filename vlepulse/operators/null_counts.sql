-- Nulls per column of the master table, before any cleaning.
WITH typed AS (
    SELECT c.code_module, c.code_presentation, c.id_student, c.date, c.sum_click, v.activity_type
    FROM student_vle c
    JOIN vle v
      ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation AND c.id_site = v.id_site
),
features AS (
SELECT
    code_module, code_presentation, id_student,
    nullif(count(DISTINCT CASE WHEN activity_type = 'dataplus' THEN date END), 0) AS n_days_dataplus,
    nullif(count(DISTINCT CASE WHEN activity_type = 'dualpane' THEN date END), 0) AS n_days_dualpane,
    nullif(count(DISTINCT CASE WHEN activity_type = 'externalquiz' THEN date END), 0) AS n_days_externalquiz,
    nullif(count(DISTINCT CASE WHEN activity_type = 'folder' THEN date END), 0) AS n_days_folder,
    nullif(count(DISTINCT CASE WHEN activity_type = 'forumng' THEN date END), 0) AS n_days_forumng,
    nullif(count(DISTINCT CASE WHEN activity_type = 'glossary' THEN date END), 0) AS n_days_glossary,
    nullif(count(DISTINCT CASE WHEN activity_type = 'homepage' THEN date END), 0) AS n_days_homepage,
    nullif(count(DISTINCT CASE WHEN activity_type = 'htmlactivity' THEN date END), 0) AS n_days_htmlactivity,
    nullif(count(DISTINCT CASE WHEN activity_type = 'oucollaborate' THEN date END), 0) AS n_days_oucollaborate,
    nullif(count(DISTINCT CASE WHEN activity_type = 'oucontent' THEN date END), 0) AS n_days_oucontent,
    nullif(count(DISTINCT CASE WHEN activity_type = 'ouelluminate' THEN date END), 0) AS n_days_ouelluminate,
    nullif(count(DISTINCT CASE WHEN activity_type = 'ouwiki' THEN date END), 0) AS n_days_ouwiki,
    nullif(count(DISTINCT CASE WHEN activity_type = 'page' THEN date END), 0) AS n_days_page,
    nullif(count(DISTINCT CASE WHEN activity_type = 'questionnaire' THEN date END), 0) AS n_days_questionnaire,
    nullif(count(DISTINCT CASE WHEN activity_type = 'quiz' THEN date END), 0) AS n_days_quiz,
    nullif(count(DISTINCT CASE WHEN activity_type = 'repeatactivity' THEN date END), 0) AS n_days_repeatactivity,
    nullif(count(DISTINCT CASE WHEN activity_type = 'resource' THEN date END), 0) AS n_days_resource,
    nullif(count(DISTINCT CASE WHEN activity_type = 'sharedsubpage' THEN date END), 0) AS n_days_sharedsubpage,
    nullif(count(DISTINCT CASE WHEN activity_type = 'subpage' THEN date END), 0) AS n_days_subpage,
    nullif(count(DISTINCT CASE WHEN activity_type = 'url' THEN date END), 0) AS n_days_url,
    avg(CASE WHEN activity_type = 'dataplus' THEN sum_click END) AS avg_sum_clicks_dataplus,
    avg(CASE WHEN activity_type = 'dualpane' THEN sum_click END) AS avg_sum_clicks_dualpane,
    avg(CASE WHEN activity_type = 'externalquiz' THEN sum_click END) AS avg_sum_clicks_externalquiz,
    avg(CASE WHEN activity_type = 'folder' THEN sum_click END) AS avg_sum_clicks_folder,
    avg(CASE WHEN activity_type = 'forumng' THEN sum_click END) AS avg_sum_clicks_forumng,
    avg(CASE WHEN activity_type = 'glossary' THEN sum_click END) AS avg_sum_clicks_glossary,
    avg(CASE WHEN activity_type = 'homepage' THEN sum_click END) AS avg_sum_clicks_homepage,
    avg(CASE WHEN activity_type = 'htmlactivity' THEN sum_click END) AS avg_sum_clicks_htmlactivity,
    avg(CASE WHEN activity_type = 'oucollaborate' THEN sum_click END) AS avg_sum_clicks_oucollaborate,
    avg(CASE WHEN activity_type = 'oucontent' THEN sum_click END) AS avg_sum_clicks_oucontent,
    avg(CASE WHEN activity_type = 'ouelluminate' THEN sum_click END) AS avg_sum_clicks_ouelluminate,
    avg(CASE WHEN activity_type = 'ouwiki' THEN sum_click END) AS avg_sum_clicks_ouwiki,
    avg(CASE WHEN activity_type = 'page' THEN sum_click END) AS avg_sum_clicks_page,
    avg(CASE WHEN activity_type = 'questionnaire' THEN sum_click END) AS avg_sum_clicks_questionnaire,
    avg(CASE WHEN activity_type = 'quiz' THEN sum_click END) AS avg_sum_clicks_quiz,
    avg(CASE WHEN activity_type = 'repeatactivity' THEN sum_click END) AS avg_sum_clicks_repeatactivity,
    avg(CASE WHEN activity_type = 'resource' THEN sum_click END) AS avg_sum_clicks_resource,
    avg(CASE WHEN activity_type = 'sharedsubpage' THEN sum_click END) AS avg_sum_clicks_sharedsubpage,
    avg(CASE WHEN activity_type = 'subpage' THEN sum_click END) AS avg_sum_clicks_subpage,
    avg(CASE WHEN activity_type = 'url' THEN sum_click END) AS avg_sum_clicks_url,
    count(DISTINCT date) AS total_n_days,
    avg(sum_click) AS avg_total_sum_clicks
FROM typed
GROUP BY code_module, code_presentation, id_student
),
master AS (
SELECT i.code_module, i.code_presentation, i.id_student, i.gender, i.region, i.highest_education, i.imd_band, i.age_band, i.num_of_prev_attempts, i.studied_credits, i.disability, i.final_result,
    r.date_registration, r.date_unregistration,
    f.n_days_dataplus, f.n_days_dualpane, f.n_days_externalquiz, f.n_days_folder, f.n_days_forumng, f.n_days_glossary, f.n_days_homepage, f.n_days_htmlactivity, f.n_days_oucollaborate, f.n_days_oucontent, f.n_days_ouelluminate, f.n_days_ouwiki, f.n_days_page, f.n_days_questionnaire, f.n_days_quiz, f.n_days_repeatactivity, f.n_days_resource, f.n_days_sharedsubpage, f.n_days_subpage, f.n_days_url, f.avg_sum_clicks_dataplus, f.avg_sum_clicks_dualpane, f.avg_sum_clicks_externalquiz, f.avg_sum_clicks_folder, f.avg_sum_clicks_forumng, f.avg_sum_clicks_glossary, f.avg_sum_clicks_homepage, f.avg_sum_clicks_htmlactivity, f.avg_sum_clicks_oucollaborate, f.avg_sum_clicks_oucontent, f.avg_sum_clicks_ouelluminate, f.avg_sum_clicks_ouwiki, f.avg_sum_clicks_page, f.avg_sum_clicks_questionnaire, f.avg_sum_clicks_quiz, f.avg_sum_clicks_repeatactivity, f.avg_sum_clicks_resource, f.avg_sum_clicks_sharedsubpage, f.avg_sum_clicks_subpage, f.avg_sum_clicks_url, f.total_n_days, f.avg_total_sum_clicks
FROM student_info i
JOIN student_registration r
  ON i.code_module = r.code_module AND i.code_presentation = r.code_presentation AND i.id_student = r.id_student
JOIN features f
  ON i.code_module = f.code_module AND i.code_presentation = f.code_presentation AND i.id_student = f.id_student
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (
    SELECT unnest([
    struct_pack(column_name := 'code_module', nulls := count(*) - count(code_module)),
    struct_pack(column_name := 'code_presentation', nulls := count(*) - count(code_presentation)),
    struct_pack(column_name := 'id_student', nulls := count(*) - count(id_student)),
    struct_pack(column_name := 'gender', nulls := count(*) - count(gender)),
    struct_pack(column_name := 'region', nulls := count(*) - count(region)),
    struct_pack(column_name := 'highest_education', nulls := count(*) - count(highest_education)),
    struct_pack(column_name := 'imd_band', nulls := count(*) - count(imd_band)),
    struct_pack(column_name := 'age_band', nulls := count(*) - count(age_band)),
    struct_pack(column_name := 'num_of_prev_attempts', nulls := count(*) - count(num_of_prev_attempts)),
    struct_pack(column_name := 'studied_credits', nulls := count(*) - count(studied_credits)),
    struct_pack(column_name := 'disability', nulls := count(*) - count(disability)),
    struct_pack(column_name := 'final_result', nulls := count(*) - count(final_result)),
    struct_pack(column_name := 'date_registration', nulls := count(*) - count(date_registration)),
    struct_pack(column_name := 'date_unregistration', nulls := count(*) - count(date_unregistration)),
    struct_pack(column_name := 'n_days_dataplus', nulls := count(*) - count(n_days_dataplus)),
    struct_pack(column_name := 'n_days_dualpane', nulls := count(*) - count(n_days_dualpane)),
    struct_pack(column_name := 'n_days_externalquiz', nulls := count(*) - count(n_days_externalquiz)),
    struct_pack(column_name := 'n_days_folder', nulls := count(*) - count(n_days_folder)),
    struct_pack(column_name := 'n_days_forumng', nulls := count(*) - count(n_days_forumng)),
    struct_pack(column_name := 'n_days_glossary', nulls := count(*) - count(n_days_glossary)),
    struct_pack(column_name := 'n_days_homepage', nulls := count(*) - count(n_days_homepage)),
    struct_pack(column_name := 'n_days_htmlactivity', nulls := count(*) - count(n_days_htmlactivity)),
    struct_pack(column_name := 'n_days_oucollaborate', nulls := count(*) - count(n_days_oucollaborate)),
    struct_pack(column_name := 'n_days_oucontent', nulls := count(*) - count(n_days_oucontent)),
    struct_pack(column_name := 'n_days_ouelluminate', nulls := count(*) - count(n_days_ouelluminate)),
    struct_pack(column_name := 'n_days_ouwiki', nulls := count(*) - count(n_days_ouwiki)),
    struct_pack(column_name := 'n_days_page', nulls := count(*) - count(n_days_page)),
    struct_pack(column_name := 'n_days_questionnaire', nulls := count(*) - count(n_days_questionnaire)),
    struct_pack(column_name := 'n_days_quiz', nulls := count(*) - count(n_days_quiz)),
    struct_pack(column_name := 'n_days_repeatactivity', nulls := count(*) - count(n_days_repeatactivity)),
    struct_pack(column_name := 'n_days_resource', nulls := count(*) - count(n_days_resource)),
    struct_pack(column_name := 'n_days_sharedsubpage', nulls := count(*) - count(n_days_sharedsubpage)),
    struct_pack(column_name := 'n_days_subpage', nulls := count(*) - count(n_days_subpage)),
    struct_pack(column_name := 'n_days_url', nulls := count(*) - count(n_days_url)),
    struct_pack(column_name := 'avg_sum_clicks_dataplus', nulls := count(*) - count(avg_sum_clicks_dataplus)),
    struct_pack(column_name := 'avg_sum_clicks_dualpane', nulls := count(*) - count(avg_sum_clicks_dualpane)),
    struct_pack(column_name := 'avg_sum_clicks_externalquiz', nulls := count(*) - count(avg_sum_clicks_externalquiz)),
    struct_pack(column_name := 'avg_sum_clicks_folder', nulls := count(*) - count(avg_sum_clicks_folder)),
    struct_pack(column_name := 'avg_sum_clicks_forumng', nulls := count(*) - count(avg_sum_clicks_forumng)),
    struct_pack(column_name := 'avg_sum_clicks_glossary', nulls := count(*) - count(avg_sum_clicks_glossary)),
    struct_pack(column_name := 'avg_sum_clicks_homepage', nulls := count(*) - count(avg_sum_clicks_homepage)),
    struct_pack(column_name := 'avg_sum_clicks_htmlactivity', nulls := count(*) - count(avg_sum_clicks_htmlactivity)),
    struct_pack(column_name := 'avg_sum_clicks_oucollaborate', nulls := count(*) - count(avg_sum_clicks_oucollaborate)),
    struct_pack(column_name := 'avg_sum_clicks_oucontent', nulls := count(*) - count(avg_sum_clicks_oucontent)),
    struct_pack(column_name := 'avg_sum_clicks_ouelluminate', nulls := count(*) - count(avg_sum_clicks_ouelluminate)),
    struct_pack(column_name := 'avg_sum_clicks_ouwiki', nulls := count(*) - count(avg_sum_clicks_ouwiki)),
    struct_pack(column_name := 'avg_sum_clicks_page', nulls := count(*) - count(avg_sum_clicks_page)),
    struct_pack(column_name := 'avg_sum_clicks_questionnaire', nulls := count(*) - count(avg_sum_clicks_questionnaire)),
    struct_pack(column_name := 'avg_sum_clicks_quiz', nulls := count(*) - count(avg_sum_clicks_quiz)),
    struct_pack(column_name := 'avg_sum_clicks_repeatactivity', nulls := count(*) - count(avg_sum_clicks_repeatactivity)),
    struct_pack(column_name := 'avg_sum_clicks_resource', nulls := count(*) - count(avg_sum_clicks_resource)),
    struct_pack(column_name := 'avg_sum_clicks_sharedsubpage', nulls := count(*) - count(avg_sum_clicks_sharedsubpage)),
    struct_pack(column_name := 'avg_sum_clicks_subpage', nulls := count(*) - count(avg_sum_clicks_subpage)),
    struct_pack(column_name := 'avg_sum_clicks_url', nulls := count(*) - count(avg_sum_clicks_url)),
    struct_pack(column_name := 'total_n_days', nulls := count(*) - count(total_n_days)),
    struct_pack(column_name := 'avg_total_sum_clicks', nulls := count(*) - count(avg_total_sum_clicks))
    ], recursive := true) FROM master
)
