"""Declared schemas of the raw exports and the column families the jobs use.

Raw tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The enrolment key: a student's registration on one presentation of a module.
ENROLMENT_KEY = ["code_module", "code_presentation", "id_student"]
PRESENTATION_KEY = ["code_module", "code_presentation"]
SITE_KEY = ["code_module", "code_presentation", "id_site"]

RAW_TABLE_DDL: dict[str, str] = {
    "courses": "code_module STRING, code_presentation STRING, module_presentation_length INT",
    "vle": (
        "id_site BIGINT, code_module STRING, code_presentation STRING, activity_type STRING, "
        "week_from INT, week_to INT"
    ),
    "assessments": (
        "code_module STRING, code_presentation STRING, id_assessment BIGINT, assessment_type STRING, "
        "date INT, weight DOUBLE"
    ),
    "student_info": (
        "code_module STRING, code_presentation STRING, id_student BIGINT, gender STRING, region STRING, "
        "highest_education STRING, imd_band STRING, age_band STRING, num_of_prev_attempts INT, "
        "studied_credits INT, disability STRING, final_result STRING"
    ),
    "student_registration": (
        "code_module STRING, code_presentation STRING, id_student BIGINT, date_registration INT, "
        "date_unregistration INT"
    ),
    "student_assessment": (
        "id_assessment BIGINT, id_student BIGINT, date_submitted INT, is_banked INT, score DOUBLE"
    ),
    "student_vle": (
        "code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, date INT, "
        "sum_click INT"
    ),
}

RAW_TABLES = list(RAW_TABLE_DDL)


def raw_schema(name: str) -> T.StructType:
    """The declared StructType of one raw table (all fields nullable)."""
    return T._parse_datatype_string(RAW_TABLE_DDL[name])


# The twenty activity types of the learning platform, in the order their
# feature columns appear (sorted by name).
ACTIVITY_TYPES = [
    "dataplus", "dualpane", "externalquiz", "folder", "forumng", "glossary", "homepage",
    "htmlactivity", "oucollaborate", "oucontent", "ouelluminate", "ouwiki", "page",
    "questionnaire", "quiz", "repeatactivity", "resource", "sharedsubpage", "subpage", "url",
]

DAYS_PREFIX = "n_days_"
CLICKS_PREFIX = "avg_sum_clicks_"
TOTAL_COLUMNS = ["total_n_days", "avg_total_sum_clicks"]


def per_type_columns(types: list[str] | None = None) -> list[str]:
    """The per-type feature columns: every n_days_<type>, then every avg_sum_clicks_<type>."""
    types = ACTIVITY_TYPES if types is None else types
    return [DAYS_PREFIX + t for t in types] + [CLICKS_PREFIX + t for t in types]


# Columns capped at their 98th percentile during cleaning, besides the per-type columns.
CAPPED_BASE_COLUMNS = ["num_of_prev_attempts", "studied_credits"]

# Categorical columns turned into sorted integer codes for modelling.
ENCODED_COLUMNS = [
    "final_result", "age_band", "imd_band", "disability", "gender", "region",
    "highest_education", "code_module", "semester",
]

# Numeric and categorical columns the descriptive statistics explore.
EXPLORED_NUMERIC = ["num_of_prev_attempts", "studied_credits", "total_n_days", "avg_total_sum_clicks"]
EXPLORED_CATEGORICAL = [
    "code_module", "code_presentation", "gender", "region", "highest_education", "imd_band",
    "age_band", "disability", "final_result",
]

OUTCOME = "final_result"
# Outcome labels that count as a negative course outcome (the classifier's positive class).
NEGATIVE_OUTCOMES = ["Fail", "Withdrawn"]
OUTCOME_LABELS = ["Pass", "Fail", "Withdrawn", "Distinction"]

# The outcome classifier's fourteen features, in order.
CLASSIFIER_FEATURES = [
    "code_module", "gender", "region", "highest_education", "imd_band", "age_band",
    "num_of_prev_attempts", "studied_credits", "disability", "total_n_days",
    "avg_total_sum_clicks", "year", "semester", "overall_total_clicks",
]
