"""A hand-made set of source tables small enough to work out by hand.

All rows are made up for the tests. Subscribers 0-3, programs 0-4; the
cutoff week 40 of 2023 runs from 1 to 7 October.
"""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


WATCH = [
    # subsr_id, program_id, log_dt, use_tms, disp_rtm_sec, e_bool
    (0, 0, "2023-10-01 10:00", 30, 100, 0),   # repeat viewing
    (0, 0, "2023-10-02 10:00", 80, 100, 0),   # the maximum wins
    (0, 1, "2023-10-02 11:00", 0, 100, 0),    # zero rating
    (1, 1, "2023-10-03 09:00", 150, 100, 0),  # ratio above 1
    (1, 2, "2023-10-03 10:00", 50, 100, 1),   # excluded by flag
    (2, 2, "2023-10-07 23:59", 50, 200, 0),   # last minute of week 40
    (2, 0, "2023-10-08 00:00", 10, 100, 0),   # week 41, cut off
    (3, 4, "2023-10-04 12:00", 20, 0, 0),     # zero running time: no ratio
    (None, 4, "2023-10-04 12:00", 20, 100, 0),  # null key
    (3, 4, "2023-10-05 12:00", 20, 100, None),  # null flag
]

CLICKS = [
    # subsr_id, program_id, program_name, log_dt, e_bool
    (0, 0, "a", "2023-10-01 09:00", 0),    # clicked and watched
    (0, 3, "d", "2023-10-01 23:00", 0),    # 26 hours before the latest click
    (1, 1, "b", "2023-10-02 08:00", 0),    # repeat click
    (1, 1, "b", "2023-10-02 09:00", 0),    # repeat click
    (1, 1, "b", "2023-10-03 01:00", 0),    # latest click
    (2, 3, None, "2023-10-02 12:00", 0),   # counted by log time, not by name
]

PROGRAMS = [
    # program_id, program_name, ct_cl, program_genre, release_date, age_limit, e_bool
    (0, "a", "film", "drama, comedy", "2019-05-03", "15", 0),
    (1, 'b "quoted"', "TV", "", "2019", "All", 0),
    (2, "c", "film", None, None, None, 0),
    (3, "d", "film", "kids", "20190503", "12", 0),
    (4, "e", "film", "old", "2019.05.03", "19", 1),
]

SUBSCRIBERS = [(0,), (1,), (2,), (3,), (9,)]

OVERRIDES = [(1, "music, drama", "2023-09-01 00:00"), (4, "x", "2023-09-01 00:00"), (7, "y", "2023-09-01 00:00")]


def write_tables(folder: str) -> str:
    us = pa.timestamp("us")
    watch = pa.table({
        "subsr_id": pa.array([r[0] for r in WATCH], pa.int64()),
        "program_id": pa.array([r[1] for r in WATCH], pa.int64()),
        "program_name": pa.array(["p"] * len(WATCH), pa.string()),
        "episode_num": pa.array([1] * len(WATCH), pa.int32()),
        "log_dt": pa.array([ts(r[2]) for r in WATCH], us),
        "use_tms": pa.array([r[3] for r in WATCH], pa.int64()),
        "disp_rtm_sec": pa.array([r[4] for r in WATCH], pa.int64()),
        "count_watch": pa.array([1] * len(WATCH), pa.int32()),
        "month": pa.array([10] * len(WATCH), pa.int32()),
        "e_bool": pa.array([r[5] for r in WATCH], pa.int32()),
        "load_dt": pa.array([ts(r[2]) + dt.timedelta(days=i) for i, r in enumerate(WATCH)], us),
    })
    clicks = pa.table({
        "subsr_id": pa.array([r[0] for r in CLICKS], pa.int64()),
        "program_id": pa.array([r[1] for r in CLICKS], pa.int64()),
        "program_name": pa.array([r[2] for r in CLICKS], pa.string()),
        "episode_num": pa.array([None] * len(CLICKS), pa.int32()),
        "log_dt": pa.array([ts(r[3]) for r in CLICKS], us),
        "month": pa.array([10] * len(CLICKS), pa.int32()),
        "e_bool": pa.array([r[4] for r in CLICKS], pa.int32()),
        "load_dt": pa.array([ts(r[3]) + dt.timedelta(days=40 * i) for i, r in enumerate(CLICKS)], us),
    })
    programs = pa.table({
        "program_id": pa.array([r[0] for r in PROGRAMS], pa.int64()),
        "program_name": pa.array([r[1] for r in PROGRAMS], pa.string()),
        "ct_cl": pa.array([r[2] for r in PROGRAMS], pa.string()),
        "program_genre": pa.array([r[3] for r in PROGRAMS], pa.string()),
        "release_date": pa.array([r[4] for r in PROGRAMS], pa.string()),
        "age_limit": pa.array([r[5] for r in PROGRAMS], pa.string()),
        "e_bool": pa.array([r[6] for r in PROGRAMS], pa.int32()),
    })
    subscribers = pa.table({
        "subsr_id": pa.array([r[0] for r in SUBSCRIBERS], pa.int64()),
        "join_dt": pa.array([None] * len(SUBSCRIBERS), us),
        "region_cd": pa.array([None] * len(SUBSCRIBERS), pa.string()),
        "product_cd": pa.array(["basic"] * len(SUBSCRIBERS), pa.string()),
        "birth_year": pa.array([None] * len(SUBSCRIBERS), pa.int32()),
    })
    overrides = pa.table({
        "program_id": pa.array([r[0] for r in OVERRIDES], pa.int64()),
        "program_genre": pa.array([r[1] for r in OVERRIDES], pa.string()),
        "updated_at": pa.array([ts(r[2]) for r in OVERRIDES], us),
    })
    for name, table in [("watch_log", watch), ("click_log", clicks), ("programs", programs),
                        ("subscribers", subscribers), ("genre_overrides", overrides)]:
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
