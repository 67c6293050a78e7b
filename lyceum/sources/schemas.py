"""Declared schemas of the warehouse's inputs.

``seq`` is a record's unique arrival sequence number within its topic. Business values are kept as strings and parsed
only by the job that needs them. ``ts`` is in epoch seconds for exams and in epoch milliseconds for video.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPED_COLUMNS = {
    "seq": LongType(),
    "ts": LongType(),
    "entry_id": LongType(),
    "arrived_at": TimestampType(),
}


def _schema(column_names: str) -> StructType:
    return StructType(
        [
            StructField(name, _TYPED_COLUMNS.get(name, StringType()))
            for name in column_names.split()
        ]
    )


RAW_LINE_SCHEMA = _schema("seq arrived_at payload")

# Rules must be loaded before the changes they route, so streams always read this topic's entire backlog.
RULE_TOPIC = "config_changes"

RAW_TOPICS = {
    "ods_log": RAW_LINE_SCHEMA,
    "ods_db": RAW_LINE_SCHEMA,
    RULE_TOPIC: RAW_LINE_SCHEMA,
}

FEEDS = {
    "exam_paper_feed": _schema(
        "seq exam_id user_id paper_id score duration_sec submit_time ts"
    ),
    "exam_question_feed": _schema(
        "exam_id paper_id question_id user_id answer is_correct score create_time ts"
    ),
    "video_feed": _schema(
        "seq mid uid is_new channel area os app_version video_id play_sec position_sec ts"
    ),
}

DIMENSIONS = {
    "dim_user_info": _schema(
        "id login_name nick_name user_level birthday gender create_time operate_time"
    ),
    "dim_course_info": _schema(
        "id course_name subject_id actual_price course_introduce"
    ),
    "dim_chapter_info": _schema("id chapter_name course_id is_free"),
    "dim_video_info": _schema("id video_name during_sec chapter_id"),
    "dim_test_paper": _schema("id paper_title course_id"),
}

SEARCH_INPUTS = {
    "search_feed": _schema("seq mid search_text ts"),
    "search_dictionary": _schema("entry_id word"),
}

SCHEMAS = {**RAW_TOPICS, **FEEDS, **DIMENSIONS, **SEARCH_INPUTS}
