"""Client sessions and the store of loaded web logs, on made-up log lines."""

from __future__ import annotations

import datetime as dt

from lakeshore.plans import weblogs

START = dt.datetime(2024, 3, 1, 23, 0)


def line(client: str, minutes: float, size: str = "10", day: str | None = None) -> str:
    at = START + dt.timedelta(minutes=minutes)
    return f'{client} - u [{day or at.strftime("%d/%b/%Y")}:{at:%H:%M:%S} +0000] "GET /" 200 {size} "-" "made up"'


def test_sessions_end_after_a_pause_longer_than_half_an_hour(spark):
    """A client that never rests, pauses of exactly 30 minutes and one second more, and lines out of order."""
    rows = [line("1.1.1.1", m / 2) for m in range(400)] + [line("2.2.2.2", m, size) for m, size in ((60, "-"), (0, "5"), (30, "3-4"), (0, "7"))]
    rows += [line("3.3.3.3", m) for m in (0, 30, 60 + 1 / 60)] + ["junk", line("4.4.4.4", 0, day="31/Feb/2024")]
    lines = spark.createDataFrame([(f"f{i % 3}", value) for i, value in enumerate(rows)], "log_file string, value string").repartition(5)
    found = sorted((r["client"], int((r["session_start"] - START).total_seconds()), int((r["session_end"] - START).total_seconds()), r["requests"], r["total_bytes"]) for r in weblogs.client_sessions_of(lines).collect())
    assert found == [("1.1.1.1", 0, 199 * 60 + 30, 400, 4000), ("2.2.2.2", 0, 3600, 4, 12), ("3.3.3.3", 0, 1800, 2, 20), ("3.3.3.3", 3601, 3601, 1, 10)]


def test_a_file_loaded_again_replaces_its_rows_only(spark, workdir):
    store = weblogs.LogStore(workdir)
    first = {"a.log": [line("1.1.1.1", 0), line("1.1.1.1", 120), "junk a"], "b.log": [line("2.2.2.2", 0), line("2.2.2.2", 0), "junk b", "junk b"]}
    weblogs.load_logs(spark.createDataFrame([(name, value) for name, values in first.items() for value in values], "log_file string, value string"), store)
    state = lambda: (sorted((r["log_file"], r["client"], str(r["day"])) for r in weblogs.read_requests(spark, store).collect()), sorted(map(tuple, weblogs.read_rejected(spark, store).collect())))
    kept = [("b.log", "2.2.2.2", "2024-03-01")] * 2
    bad = [("b.log", "junk b")] * 2
    assert state() == ([("a.log", "1.1.1.1", "2024-03-01"), ("a.log", "1.1.1.1", "2024-03-02"), *kept], [("a.log", "junk a"), *bad])
    raw = f"{workdir}/raw"
    for values, rows, rejected in (([line("3.3.3.3", 1)], [("a.log", "3.3.3.3", "2024-03-01")], []), (["only junk"], [], [("a.log", "only junk")])):
        for _ in range(2):  # the same load twice changes nothing
            spark.createDataFrame([(v,) for v in values], "value string").write.mode("overwrite").text(raw)
            weblogs.load_log_file(spark, raw, "a.log", store)
            assert state() == ([*rows, *kept], [*rejected, *bad])
