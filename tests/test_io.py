"""Readers, writers, HTML extraction and restartable streams on small inputs."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from riskloom.sources.sinks import write_csv
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming.ledger import ingest_stream, run_alerts

PAGE = """<html><head><title>Launch list &amp; more</title></head><body>
<table class="wikitable plainrowheaders collapsible"><tbody>
<tr><th>Flight No.</th><th>Date and<br/>time (<a href="/u">UTC</a>)</th><th><a href="/v">Version,<br/>Booster</a><sup>[b]</sup></th>
<th>Launch site</th><th>Payload<sup>[c]</sup></th><th>Payload mass</th><th>Orbit</th><th>Customer</th><th>Launch<br/>outcome</th><th>Booster landing</th></tr>
<tr><th>7</th><td>4 June 2010,<br/>18:45</td><td>K9 v1.0<sup>[1]</sup><br/>B0003<sup>[2]</sup></td><td><a href="/s">CCA</a></td>
<td><a href="/p">Dragon</a></td><td>1,000&#160;kg (2,200 lb)</td><td><a href="/o">LEO</a></td><td><a href="/c">ASTRA</a></td>
<td>Success\n</td><td>Failure<br/>(parachute)</td></tr>
<tr><td colspan="9">A description row.</td></tr>
<tr><th>8<sup>[x]</sup></th><td>x</td></tr>
</tbody></table>
<table class="infobox"><tr><td>nav</td></tr></table>
</body></html>"""


def _pages(spark):
    return spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string")


def test_csv_rows_are_made_by_all_tasks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write_csv(spark.range(0, 40, 1, 4).select(F.spark_partition_id().alias("task")), folder, "t")
    assert sorted(pd.read_csv(path)["task"].unique()) == [0, 1, 2, 3]


def test_stream_restart_appends_each_row_once(spark, data_root):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    raw = spark.read.schema(SCHEMAS["mobile_txns"]).parquet(os.path.join(data_root, "odd", "mobile_txns.parquet"))
    half_a = raw.filter(F.col("txn_id") % 2 == 0)
    half_b = raw.filter(F.col("txn_id") % 2 == 1)
    half_a.write.parquet(os.path.join(src_dir, "part_a"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    sink, ckpt = os.path.join(out, "sink"), os.path.join(out, "ckpt")
    first = ingest_stream(spark, src_dir + "/*", sink, ckpt).count()
    half_b.unionByName(half_a.limit(5)).write.parquet(os.path.join(src_dir, "part_b"))
    again = ingest_stream(spark, src_dir + "/*", sink, ckpt)
    assert first == half_a.select("txn_id").distinct().count()
    assert again.count() == raw.select("txn_id").distinct().count()
    assert again.select("txn_id").distinct().count() == again.count()


def test_alerts_do_not_depend_on_batches_or_restarts(spark, data_root, tmp_path):
    """The same table whether both streams come at once or in parts, the scores before or after the ledger."""
    folder = f"{data_root}/sf0.001"
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("model_scores", "mobile_txns")}
    results = []
    for run, order in enumerate([(0, 1, 2, 3), (3, 2, 1, 0), (0, 2, 1, 3)]):
        parts = [(t, half) for t in tables for half in (0, 1)]
        places = {t: str(tmp_path / f"{run}-{t}") for t in tables}
        for t, df in tables.items():
            df.limit(0).write.parquet(places[t])
        for k in order:  # each part is a run of its own, which resumes the last one
            name, half = parts[k]
            tables[name].where(F.pmod(F.hash(tables[name].columns[0]), F.lit(2)) == half).coalesce(1).write.mode("append").parquet(places[name])
            alerts = run_alerts(spark, places["model_scores"], places["mobile_txns"], str(tmp_path / f"{run}-log"), str(tmp_path / f"{run}-state"))
        results.append(sorted(map(tuple, alerts.collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) > 3
