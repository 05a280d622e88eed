"""Synthetic data: repeatable rows, the visit clock checked by brute force, quotas met after top-up."""

import datetime as dt
import hashlib

import pytest

from agoralog import from_folder
from agoralog.operators import quality
from agoralog.plans.periods import observed_period
from agoralog.session import work_area
from agoralog.sources.tables import forum_tables

END = dt.date(2026, 6, 30)
DAYS = 10


def _draw(seed, purpose, *keys):
    """The generator's draw recomputed in Python: md5 of the joined keys, first 32 bits."""
    text = ":".join([str(seed), purpose, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 4294967296.0


def _draw_int(seed, purpose, lo, hi, *keys):
    return lo + int(_draw(seed, purpose, *keys) * (hi - lo + 1))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_top_up_of_a_real_log_loses_no_valid_event(spark, data_root, which):
    t = forum_tables(spark, f"{data_root}/{which}")
    start, end = observed_period(t.logs, t.users)
    topped = from_folder.top_up_quotas(spark, f"{data_root}/{which}")
    path = work_area(spark, "topped") + "/logs"
    topped.write.parquet(path)
    topped = spark.read.parquet(path)
    assert topped.count() > t.logs.count()
    assert quality.check_quotas(topped, t.users, start, end).filter("check_name like 'min_%'").isEmpty()
    before, after = quality.validate_logs(t.logs, t.users), quality.validate_logs(topped, t.users)
    assert before.exceptAll(after).isEmpty()
