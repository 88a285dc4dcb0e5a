"""Declared schemas of the campus tables and the constants the reports write.

Columns are always bound by name under these schemas; nothing is bound by position.
"""

from pyspark.sql import types as T

EXAM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("stdid", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("examclass", T.StringType(), True),
        T.StructField("score", T.IntegerType(), True),
        T.StructField("academy", T.StringType(), True),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("stdid", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("actvname", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
    ]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("classname", T.StringType(), True),
        T.StructField("inschool", T.StringType(), True),
        T.StructField("academy", T.StringType(), True),
    ]
)

# The feed: id is the arrival sequence number, repeated only by re-deliveries.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)

# The delivery log: seq numbers the deliveries, id names the reading.
LOG_SCHEMA = T.StructType([T.StructField("seq", T.LongType(), False), *FEED_SCHEMA.fields])

# Output tables of the three reports.
STUDENT_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("classname", T.StringType(), True),
        T.StructField("inschool", T.StringType(), True),
        T.StructField("passrate", T.StringType(), True),
        T.StructField("actvrate", T.StringType(), True),
        T.StructField("result", T.StringType(), True),
    ]
)

ACTIVITY_ALARM_SCHEMA = T.StructType(
    [
        T.StructField("stdid", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("ifattempt", T.IntegerType(), True),
        T.StructField("result", T.StringType(), True),
    ]
)

SCORE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("academy", T.StringType(), True),
        T.StructField("avgscore", T.IntegerType(), True),
    ]
)

# Table names used by the refresh jobs and the file layout (one Parquet file or folder per table).
EXAM_TABLE = "std_exam"
ACTIVITY_TABLE = "std_actv"
ROSTER_TABLE = "std_allinfo"
FEED_TABLE = "test_flink"
LOG_TABLE = "feed_log"
STUDENT_STATUS_TABLE = "std_info"
ACTIVITY_ALARM_TABLE = "std_actvalarm"
SCORE_BAR_TABLE = "std_scorebar"
FEED_SINK_TABLE = "test_flinksink"

# Reason texts written on every row of the two student reports:
# "exam average below standard" and "too few activities attended".
EXAM_REASON = "考试平均分不达标"
ACTIVITY_REASON = "活动参加次数不足"

# Exam verdict labels and the mark at or above which a mean passes.
PASS_LABEL = "Pass"
FAIL_LABEL = "Fail"
PASS_MARK = 60

# Valid score range for the row validator.
SCORE_MIN = 0
SCORE_MAX = 100
