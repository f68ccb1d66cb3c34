"""The command line: listing reports and writing one."""

import os
import tempfile

from fieldsurvey.__main__ import describe, main, report_names


def test_list_names_every_report_with_a_description(capsys):
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(report_names()) >= 80
    assert all(len(line.split(None, 1)) == 2 for line in out)
    assert describe().splitlines() == out


def test_writes_a_report(spark, root):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "pivot")
    main(["queue_hour_weekday_pivot", os.path.join(root, "sf0.001"), "--out", target])
    assert spark.read.parquet(target).count() > 0


def test_every_report_says_what_it_does():
    from fieldsurvey.plans import reports

    missing = [n for n in report_names() if not (getattr(reports, n).__doc__ or "").strip()]
    assert missing == []
