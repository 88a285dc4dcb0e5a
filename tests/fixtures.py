"""Small hand-made tables with the edge cases the reports must get right.

All names, ids and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from campuslens import schemas

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

EXAMS = [
    (1, 10, "ann", "math", 59, "north"),  # mean of exactly 60 passes
    (2, 10, "ann", "math", 61, "north"),  # a repeated subject counts
    (3, 11, "bo", "math", 59, "north"),  # 59.5 truncates to 59
    (4, 11, "bo", "art", 60, "north"),
    (5, 13, "cy", "math", 90, "南院"),  # namesakes merge
    (6, 12, "cy", "art", 40, "南院"),  # the first stdid wins, not the smallest
    (7, 14, "Ann", "art", 99, "南院"),  # keys are case-sensitive
    (8, 15, "di", "art", None, "north"),  # a null score
]

CHECKINS = [
    (1, 10, "ann", "choir", 1),  # a repeated activity counts
    (2, 10, "ann", "choir", 1),
    (3, 11, "bo", "choir", 1),  # exactly on quota raises the alarm
    (4, 12, "cy", "choir", 5),  # the first quota wins
    (5, 12, "cy", "chess", 1),
    (6, 15, "di", "chess", None),  # a null quota
]

ROSTER = [
    (10, "ann", "cs-2024-1班", "1", "north"),
    (11, "bo", "cs-2024-1班", " 1", "north"),
    (13, "cy", None, "是", "南院"),
    (99, "zed", "cs-2024-2班", "0", None),
]


def _ts(seconds):
    return None if seconds is None else EPOCH + dt.timedelta(seconds=seconds)


# id, name, age, seconds after EPOCH
PEOPLE = [
    (1, "a", 5, 0),  # the only row the leader feed drops
    (2, "b", 9, 1),
    (3, "a", 4, 2),  # a tie with b's 9; exactly 2 s after row 1
    (4, "a", 3, 5),  # exactly 3 s after row 3
    (5, "b", -2, 20),
    (6, "a", -7, 30),  # a falling total; negative division
]


def exams_df(spark, rows=EXAMS):
    return spark.createDataFrame(rows, schemas.EXAM_SCHEMA)


def checkins_df(spark, rows=CHECKINS):
    return spark.createDataFrame(rows, schemas.ACTIVITY_SCHEMA)


def roster_df(spark, rows=ROSTER):
    return spark.createDataFrame(rows, schemas.ROSTER_SCHEMA)


def feed_df(spark, rows=PEOPLE):
    return spark.createDataFrame([(i, n, a, _ts(t)) for i, n, a, t in rows], schemas.FEED_SCHEMA)
