"""CSV landing and the versioned table store."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans.refresh import land_staging
from starmart.sources.schemas import STAGING_SCHEMAS, STAGING_TABLES
from starmart.sources.store import TableStore

# Made-up review export: a quoted comma, doubled quotes, an embedded CRLF and
# LF, padding, an empty field, and one deliberately broken record (text in
# the integer score column).
REVIEWS_CSV = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\n"
    'r1,o1,5,,"fast, ""great""",2017-12-02 00:00:00,\n'
    'r2,o1,3,Title,"line one\r\nline two\nline three",2017-12-09 00:00:00,2017-12-10 10:00:00\n'
    'r3,o2,4,,"  padded  ",2017-12-23 00:00:00,2017-12-24 00:00:00\n'
    "r4,o3,five,,broken,2018-02-20 00:00:00,\n"
)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part-0.csv", "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_landing_sets_malformed_records_aside(spark, scratch):
    csv_root = f"{scratch}/exports"
    _write(csv_root, "order_reviews", REVIEWS_CSV)
    counts = land_staging(spark, csv_root, f"{scratch}/staging", names=["order_reviews"])
    assert [tuple(r) for r in counts.collect()] == [("order_reviews", 3, 1)]
    store = TableStore(spark, f"{scratch}/staging")
    assert store.read("order_reviews").count() == 3
    bad = store.read("order_reviews__malformed")
    assert bad.filter(F.col("_corrupt_record").contains("five")).count() == 1


def test_line_breaks_and_quotes_survive_in_every_table(spark, scratch):
    # Made-up text that an export could hold in any of its text columns.
    text = 'one\r\ntwo\n"three", four'
    names = [name for name in STAGING_SCHEMAS if name in STAGING_TABLES]
    for name in names:
        fields = STAGING_SCHEMAS[name].fields
        cells = ['"' + text.replace('"', '""') + '"' if f.dataType.typeName() == "string" else "7" for f in fields]
        _write(f"{scratch}/all", name, ",".join(f.name for f in fields) + "\n" + (",".join(cells) + "\n") * 2)
    counts = land_staging(spark, f"{scratch}/all", f"{scratch}/landed", names=names).collect()
    assert sorted(tuple(r) for r in counts) == sorted((name, 2, 0) for name in names)
    store = TableStore(spark, f"{scratch}/landed")
    for name in names:
        for row in store.read(name).collect():
            assert {v for v in row if isinstance(v, str)} == {text}


def test_store_publishes_whole_versions(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.current_version() is None
    first = store.publish({"t": spark.range(3)})
    second = store.publish({"t": spark.range(5)})
    assert first != second and store.current_version() == second
    assert store.read("t").count() == 5


def test_checkpoint_folder_falls_back_to_the_warehouse_folder(tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    warehouse = tmp_path / "warehouse"
    code = (
        "from pyspark.sql import SparkSession\n"
        "from starmart.session import ensure_checkpoint_root, run_folder\n"
        "s = (SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')\n"
        f"     .config('spark.sql.warehouse.dir', {str(warehouse)!r}).getOrCreate())\n"
        "root = ensure_checkpoint_root(s)\n"
        "folder = run_folder(s, 'probe')\n"
        "s.range(3).write.parquet(folder)\n"
        "print(root)\n"
        "print(folder)\n")
    conf = tmp_path / "conf"
    conf.mkdir()
    # An empty configuration folder: the session starts without a checkpoint folder.
    env = {**os.environ, "PYTHONPATH": repo, "SPARK_CONF_DIR": str(conf)}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True,
                         text=True, timeout=300, check=True).stdout.split()
    root, folder = out[-2], out[-1]
    assert str(warehouse) in root and "_starmart_checkpoints" in root
    assert folder.startswith(root) and os.path.isdir(folder.removeprefix("file:"))
