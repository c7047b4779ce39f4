"""The command line runs the jobs and reports refused loads with an exit code."""

from __future__ import annotations

import uuid

from patronage import cli
from patronage.sources import files, tables


def test_metric_and_strict_load_commands(spark, small, tmp_path):
    p, r = str(tmp_path / "p"), str(tmp_path / "r")
    files.write_csv(tables.purchases(spark, small).select(*tables.PURCHASE_CSV_COLUMNS), p)
    files.write_csv(tables.reviews(spark, small).select("cid", "review_str"), r)
    out = str(tmp_path / "out")
    args = cli._parser().parse_args(["metric", "--purchases", p, "--reviews", r, "--output", out, "--date", "2021-11-30"])
    assert cli.run(spark, args) == 0
    assert spark.read.csv(out).count() > 0

    db = "cli_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    strict = cli._parser().parse_args(
        ["load-purchases", "--src", p, "--table", f"{db}.up", "--strict", "--quarantine", str(tmp_path / "q")]
    )
    assert cli.run(spark, strict) == 0
    assert spark.table(f"{db}.up").count() > 0
    loose = cli._parser().parse_args(["load-purchases", "--src", p, "--table", f"{db}.loose"])
    assert cli.run(spark, loose) == 2
    assert spark.table(f"{db}.loose").count() == 0


def test_publish_metric_replace_is_idempotent(spark, small, tmp_path):
    p, r = str(tmp_path / "p"), str(tmp_path / "r")
    files.write_csv(tables.purchases(spark, small).select(*tables.PURCHASE_CSV_COLUMNS), p)
    files.write_csv(tables.reviews(spark, small).select("cid", "review_str"), r)
    db = "cli_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    argv = ["publish-metric", "--purchases", p, "--reviews", r, "--output", str(tmp_path / "o"),
            "--table", f"{db}.metric", "--date", "2021-11-30"]
    assert cli.run(spark, cli._parser().parse_args(argv)) == 0
    appended = spark.table(f"{db}.metric").count()
    assert cli.run(spark, cli._parser().parse_args(argv + ["--replace"])) == 0
    assert cli.run(spark, cli._parser().parse_args(argv + ["--replace"])) == 0
    assert spark.table(f"{db}.metric").count() == appended > 0
