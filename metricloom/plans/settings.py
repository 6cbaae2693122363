"""Dates, experiment groups and random seed for the predefined queries.

Operators and jobs take all of these as arguments and never read the system clock.
"""

from datetime import date, datetime

from metricloom.functions.dates import DateRange
from metricloom.operators.experiments import Pair

SEED = 42
RUN_TIME = datetime(2023, 1, 10, 11)
SOURCES = ("ads", "organic")

AA_WEEK = DateRange(date(2022, 10, 26), date(2022, 11, 1))
AA_PAIR = Pair(2, 3)
AB_WEEK = DateRange(date(2022, 11, 2), date(2022, 11, 8))
AB_PAIR = Pair(control=1, treatment=2)
AB_PAIRS = (Pair(control=0, treatment=3), AB_PAIR)
GROUPS = (0, 1, 2, 3)
COMPARISONS = {AA_PAIR: AA_WEEK, **dict.fromkeys(AB_PAIRS, AB_WEEK)}

RFM_YEAR = DateRange(date(2017, 1, 1), date(2017, 12, 31))
LATER_RFM_YEAR = DateRange(date(2017, 7, 1), date(2018, 6, 30))
REPURCHASE_CUTOFF = date(2018, 1, 1)

# Arrival dates that split the logs and order exports into incremental batches.
LOG_SPLIT_DATES = (date(2022, 12, 1), date(2023, 1, 6))
EXPORT_SPLIT_DATES = (date(2018, 9, 10),)
STREAM_RESTARTS = (date(2022, 12, 1),)
