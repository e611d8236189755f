"""A twelve-episode export exercising the boundary and null rules.

All rows are made up for the tests. The window of most checks is
January-June 2020; ages are taken on 2020-07-01.
"""

from __future__ import annotations

import datetime as dt

from demografia.sources.tables import EPISODE_EXPORT_SCHEMA

CAPTURED = dt.datetime(2024, 1, 1)

# episode_id, perm_id, sex, dob, household, latitude, longitude,
# start_date, start_type, end_date, end_type, year
EDGE_ROWS = [
    (1, "P01", "F", "1980-07-01", "0101-001", "-25.0", "32.0", "2018-01-01", "OTH", None, None, 1999),
    (2, "P02", "M", "2020-03-15", "0101-001", None, None, "2020-03-15", "BIR", None, None, 1999),
    (3, "P03", "M", "1920-07-01", "0101-002", "-25.5", "33.0", "2018-01-01", "OTH", "2020-07-01", "DTH", 1999),
    (4, "P04", "F", "1995-07-07", "0102-001", "95.0", "200.0", "2019-07-01", "ENT", "2020-01-01", "EXT", 1999),
    (5, "P04", "F", "1995-07-07", "0102-001", "abc", None, "2020-06-30", "ENT", None, None, 1999),
    (6, "P05", "M", "2020-07-02", "0102-001", "-25.0", "32.0", "2020-07-02", "BIR", "2020-07-02", "DTH", 1999),
    (7, "P06", None, "not-a-date", "0103-001", None, None, "2019-02-01", "ENT", "2019-12-31", "EXT", 1999),
    (8, "P07", "F", "1970-01-01", None, None, None, "2018-05-05", "ENT", "2021-05-05", "DTH", 1999),
    (9, None, "M", "2000-01-01", "0101-002", "-25.5", "33.0", "2019-03-01", "ENT", "2020-02-01", "EXT", 1999),
    (10, "P08", "F", "2010-10-10", "0101-002", "-25.5", "33.0", "2018-01-01", "OTH", "2020-07-01", "EXT", 1999),
    (11, "P09", "M", "1960-02-29", "0101-003", "-26.0", "32.5", "2022-01-01", "OTH", "2022-06-30", None, 1999),
    (12, "P01", "F", "1980-07-01", "0101-002", "-25.5", "33.0", "2019-01-01", "ENT", None, None, 1999),
]


def edge_export(spark, extra=()):
    """The edge rows (plus ``extra``) as a raw export DataFrame."""
    rows = [(*r, CAPTURED) for r in list(EDGE_ROWS) + list(extra)]
    return spark.createDataFrame(rows, EPISODE_EXPORT_SCHEMA)
