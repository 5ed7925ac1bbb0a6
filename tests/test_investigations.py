"""Following actors, objects and settings over time: boundary rows built by hand."""

import datetime as dt
import random
from auditlens.operators.baselines import first_time_access, unusual_actor_days
from tests.rows import event, frame

TABLE = {"table_full_name": "a.b.c"}


def _request(time, status, **kw):
    return event(time, status=status, action="generateTemporaryTableCredential", params=TABLE, **kw)


def test_days_are_judged_by_the_weeks_before(spark):
    day = lambda d, n, email: [event(f"2024-01-{d:02d} 12:00:00", email=email) for _ in range(n)]
    rows = day(1, 1, "x") + day(4, 2, "busy") + day(5, 16, "busy") + day(5, 16, "new") + day(5, 15, "few") + day(3, 40, "early")
    found = {r.email: r for r in unusual_actor_days(frame(spark, rows), days=4).collect()}
    assert set(found) == {"busy", "new"}
    assert (found["busy"].events, found["busy"].baseline, found["busy"].ratio) == (16, 0.5, 32.0)
    assert (found["new"].baseline, found["new"].ratio) == (0.0, None)
    assert unusual_actor_days(frame(spark, [])).count() == 0


def test_first_access_needs_no_earlier_one(spark):
    rows = [
        _request("2024-01-01 00:00:00", 200, email="old"),
        _request("2024-01-05 00:00:00", 200, email="old"),
        _request("2024-01-04 00:00:00", 200, email="new"),
        _request("2024-01-03 00:00:00", 403, email="new"),
    ]
    (found,) = first_time_access(frame(spark, rows), as_of="2024-01-05 00:00:00").collect()
    assert tuple(found) == ("new", "a.b.c", dt.datetime(2024, 1, 4), 1, 1)
