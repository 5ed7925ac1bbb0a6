"""Tables named in SQL commands; all commands are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlens.operators.lineage import sql_table_readers, tables_read
from tests.rows import event, frame

COMMANDS = [
    ("SELECT * FROM Main.Sales.Orders o JOIN main.sales.items i", ["main.sales.orders", "main.sales.items"]),
    ("select 1 from a.b.c union select 2 FROM\n\tA.B.C", ["a.b.c"]),
    ("select * from/* x */-- from n.o.t\n a.b.c", ["a.b.c"]),
    ("select 'from n.o.t', \"join n.o.t\" from a.b.c where x = 'it\\'s from n.o.t'", ["a.b.c"]),
    ("select * from `my cat`.`s.x`.T, n.o.t", ["my cat.s.x.t"]),
    ("select `from` from`a`.b.c", ["a.b.c"]),
    ("select `it's` from a.b.c where y = 'x'", ["a.b.c"]),
    ("select * from b.c join a.b.c.d join c", []),
    ("select xfrom a.b.c, from_ a.b.c, refrom a.b.c", []),
    ("select * from (select * from a.b.c) left join\r\nd.e.f", ["a.b.c", "d.e.f"]),
    ("-- from n.o.t\nselect 1 /* join n.o.t", []),
    ("", []),
]


@pytest.mark.parametrize("command,tables", COMMANDS)
def test_tables_follow_from_and_join(spark, command, tables):
    assert spark.range(1).select(tables_read(F.lit(command))).first()[0] == tables


def test_long_commands(spark):
    texts = ["'" + "ab\\'" * 300_000 + "' from a.b.c", "from" + " /* x */" * 200_000 + " a.b.c", "/*" + "*" * 900_000 + "*/ from a.b.c"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(tables_read(F.col("t")))
    assert [r[0] for r in found.collect()] == [["a.b.c"]] * 3


def test_readers_are_counted_by_command(spark):
    run = lambda time, text, language="sql", **kw: event(
        time, params={"commandText": text, "commandLanguage": language}, **kw
    )
    rows = [
        run("2024-01-01 00:00:00", "select * from a.b.c join a.b.c", event_id="copy"),
        run("2024-01-01 00:00:00", "select * from a.b.c join a.b.c", event_id="copy"),
        run("2024-01-03 00:00:00", "select * from A.b.c", "SQL", status=400),
        run("2024-01-02 00:00:00", "select * from a.b.c", None),
        run("2024-01-05 00:00:00", "from a.b.c import d", "python"),
        run("2024-01-05 00:00:00", None),
        event("2024-01-04 00:00:00", params={"commandText": "table x; from a.b.c"}, email=None),
    ]
    found = sql_table_readers(frame(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        ("a.b.c", "a@x", 3, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)),
        ("a.b.c", None, 1, dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 4)),
    }
