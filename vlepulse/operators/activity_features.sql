-- Activity features per enrolment: typed click rows (inner join to sites), distinct days and
-- mean clicks per log row for each of the twenty activity types, then overall totals.
WITH typed AS (
    SELECT c.code_module, c.code_presentation, c.id_student, c.date, c.sum_click, v.activity_type
    FROM student_vle c
    JOIN vle v
      ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation AND c.id_site = v.id_site
)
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
