-- Rows of the zero-filled master table (without rows lacking imd_band), distinct rows, and repeats.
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
),
filled AS (
    SELECT code_module,
    code_presentation,
    coalesce(id_student, 0) AS id_student,
    gender,
    region,
    highest_education,
    imd_band,
    age_band,
    coalesce(num_of_prev_attempts, 0) AS num_of_prev_attempts,
    coalesce(studied_credits, 0) AS studied_credits,
    disability,
    final_result,
    coalesce(date_registration, 0) AS date_registration,
    coalesce(date_unregistration, 0) AS date_unregistration,
    coalesce(n_days_dataplus, 0) AS n_days_dataplus,
    coalesce(n_days_dualpane, 0) AS n_days_dualpane,
    coalesce(n_days_externalquiz, 0) AS n_days_externalquiz,
    coalesce(n_days_folder, 0) AS n_days_folder,
    coalesce(n_days_forumng, 0) AS n_days_forumng,
    coalesce(n_days_glossary, 0) AS n_days_glossary,
    coalesce(n_days_homepage, 0) AS n_days_homepage,
    coalesce(n_days_htmlactivity, 0) AS n_days_htmlactivity,
    coalesce(n_days_oucollaborate, 0) AS n_days_oucollaborate,
    coalesce(n_days_oucontent, 0) AS n_days_oucontent,
    coalesce(n_days_ouelluminate, 0) AS n_days_ouelluminate,
    coalesce(n_days_ouwiki, 0) AS n_days_ouwiki,
    coalesce(n_days_page, 0) AS n_days_page,
    coalesce(n_days_questionnaire, 0) AS n_days_questionnaire,
    coalesce(n_days_quiz, 0) AS n_days_quiz,
    coalesce(n_days_repeatactivity, 0) AS n_days_repeatactivity,
    coalesce(n_days_resource, 0) AS n_days_resource,
    coalesce(n_days_sharedsubpage, 0) AS n_days_sharedsubpage,
    coalesce(n_days_subpage, 0) AS n_days_subpage,
    coalesce(n_days_url, 0) AS n_days_url,
    coalesce(avg_sum_clicks_dataplus, 0) AS avg_sum_clicks_dataplus,
    coalesce(avg_sum_clicks_dualpane, 0) AS avg_sum_clicks_dualpane,
    coalesce(avg_sum_clicks_externalquiz, 0) AS avg_sum_clicks_externalquiz,
    coalesce(avg_sum_clicks_folder, 0) AS avg_sum_clicks_folder,
    coalesce(avg_sum_clicks_forumng, 0) AS avg_sum_clicks_forumng,
    coalesce(avg_sum_clicks_glossary, 0) AS avg_sum_clicks_glossary,
    coalesce(avg_sum_clicks_homepage, 0) AS avg_sum_clicks_homepage,
    coalesce(avg_sum_clicks_htmlactivity, 0) AS avg_sum_clicks_htmlactivity,
    coalesce(avg_sum_clicks_oucollaborate, 0) AS avg_sum_clicks_oucollaborate,
    coalesce(avg_sum_clicks_oucontent, 0) AS avg_sum_clicks_oucontent,
    coalesce(avg_sum_clicks_ouelluminate, 0) AS avg_sum_clicks_ouelluminate,
    coalesce(avg_sum_clicks_ouwiki, 0) AS avg_sum_clicks_ouwiki,
    coalesce(avg_sum_clicks_page, 0) AS avg_sum_clicks_page,
    coalesce(avg_sum_clicks_questionnaire, 0) AS avg_sum_clicks_questionnaire,
    coalesce(avg_sum_clicks_quiz, 0) AS avg_sum_clicks_quiz,
    coalesce(avg_sum_clicks_repeatactivity, 0) AS avg_sum_clicks_repeatactivity,
    coalesce(avg_sum_clicks_resource, 0) AS avg_sum_clicks_resource,
    coalesce(avg_sum_clicks_sharedsubpage, 0) AS avg_sum_clicks_sharedsubpage,
    coalesce(avg_sum_clicks_subpage, 0) AS avg_sum_clicks_subpage,
    coalesce(avg_sum_clicks_url, 0) AS avg_sum_clicks_url,
    coalesce(total_n_days, 0) AS total_n_days,
    coalesce(avg_total_sum_clicks, 0) AS avg_total_sum_clicks
    FROM master WHERE imd_band IS NOT NULL
),
dedup AS (SELECT DISTINCT * FROM filled)
SELECT CAST((SELECT count(*) FROM filled) AS BIGINT) AS n_rows,
    CAST((SELECT count(*) FROM dedup) AS BIGINT) AS n_distinct_rows,
    CAST((SELECT count(*) FROM filled) - (SELECT count(*) FROM dedup) AS BIGINT) AS duplicates
