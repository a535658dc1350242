"""Incremental loads avoid reprocessing existing data and match the result of a full load."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.odd_tables import TABLES, make_table
from tests.support import (
    make_df,
    get_physical_plan,
    rows_of,
    count_scanned_rows,
    settings,
)
from tillflow.jobs.inputs import STORED_STAR_TABLES, read, source
from tillflow.operators import itemsets, pruning
from tillflow.plans import loading
from tillflow.plans.ledger import LoadLedger
from tillflow.plans.line_history import LineHistory
from tillflow.sources.lake import Lake, SnapshotTable
from tillflow.sources.warehouse import JdbcWarehouse, LakeWarehouse
from tillflow.streaming import layers, runner
from tillflow.streaming.catalog import CurrentCatalog
from tillflow.streaming.late_join import LateDimensionJoin


def sales(*products, day=1):
    time_fields = {
        "order_date": date(2024, 1, day),
        "order_time": "12:00:00",
        "ingest_time": datetime(2024, 2, 1),
    }
    return make_table(
        "order_lines",
        *({"pizza_name_id": p, "quantity": 1, **time_fields} for p in products),
    )


def database(spark):
    warehouse = JdbcWarehouse(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    warehouse.create(loading.STAR_TABLES)
    return warehouse


@pytest.fixture(params=["lake", "database"])
def warehouse(request, spark, lake):
    return LakeWarehouse(lake) if request.param == "lake" else database(spark)


def deliver_and_load(lake, inbox, warehouse, lines):
    inbox.deliver(lines)
    layers.run_gold(lake, lines=inbox.source)
    layers.load_warehouse(lake, warehouse)


def spy(monkeypatch, target, name):
    """Patch a function and return a list that records the arguments of each call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def stop(*_):
    raise RuntimeError("stopped by the test")


def test_load_reads_only_new_gold_files_and_affected_dates(
    spark, inbox, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "my lake"))
    warehouse = database(spark)
    deliver_and_load(lake, inbox, warehouse, sales("fig_m", "fig_m"))
    # Corrupt the files already loaded so that the next load fails if it reads them again.
    for file in Path(layers.gold_table(lake, layers.FACT).path).glob("*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    append_calls = spy(monkeypatch, JdbcWarehouse, "append")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        deliver_and_load(lake, inbox, warehouse, sales("fig_m", day=2))
        assert "*GreaterThanOrEqual(date_id,20240102)" in get_physical_plan(
            append_calls[-1][2]
        )
    loaded_df = warehouse.read(loading.FACT_TABLE).select("date_id")
    assert rows_of(loaded_df) == [(20240101,), (20240101,), (20240102,)]


def test_late_collision_removes_loaded_key_despite_interrupted_loads(
    spark, lake, inbox, warehouse, monkeypatch
):
    deliver_and_load(lake, inbox, warehouse, sales("plumless", "plumless", "fig_m"))
    inbox.deliver(sales("buckeroo", "plumless", "fig_m"))
    layers.run_gold(lake, lines=inbox.source)
    for target, method_name in [(type(warehouse), "delete"), (LoadLedger, "finish")]:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(target, method_name, stop)
            layers.load_warehouse(lake, warehouse)
    layers.load_warehouse(lake, warehouse)

    full_load_lake = Lake(spark, f"{lake.root}/at_once")
    layers.load_warehouse(lake, LakeWarehouse(full_load_lake), work=full_load_lake)
    incremental = list(map(rows_of, loading.loaded_star(warehouse)))
    assert incremental == list(
        map(rows_of, loading.loaded_star(LakeWarehouse(full_load_lake)))
    )
    assert list(map(len, incremental)) == [1, 1, 1, 2]
    rejected_df = SnapshotTable(
        lake, "rejected", layers.FACT, {"reject_reason": "string"}
    ).read()
    withdrawn_df = loading.open_ledger(lake).withdrawn.read().select("reject_reason")
    assert rows_of(withdrawn_df) == [("conflicting_pizza_sk",)] * 2
    assert rows_of(rejected_df) == [("unknown_pizza_sk",)] * 2


def test_rejected_fact_is_loaded_after_its_dimension_row_arrives(lake, inbox):
    inbox.deliver(sales("fig_m"))
    layers.run_gold(lake, lines=inbox.source)
    dim_date_df, *other_dims, _ = layers.read_gold_star(lake)
    for dates_df, expected_count in [(dim_date_df.limit(0), 0), (dim_date_df, 1)]:
        fact_table = layers.gold_table(lake, layers.FACT)
        loading.load([dates_df, *other_dims], fact_table, LakeWarehouse(lake), lake)
        assert LakeWarehouse(lake).read(loading.FACT_TABLE).count() == expected_count


def test_file_arriving_just_before_fact_run_creates_no_orphan_facts(lake, inbox):
    def run_with_late_file(*hops):
        if hops[0].table.name == layers.FACT:
            inbox.deliver(sales("leek_s", day=2))
        return runner.drain(*hops)

    inbox.deliver(sales("fig_m"))
    layers.run_gold(lake, lines=inbox.source, run=run_with_late_file)
    assert [df.count() for df in layers.read_gold_star(lake)] == [2, 1, 2, 2]


def test_small_batch_prunes_key_scan_despite_malformed_ids(spark, lake, monkeypatch):
    bronze = layers.bronze_table(lake)

    def ingest_batch(orders_df, malformed_line_id):
        bad_df = make_df(
            spark, "order_id string, pizza_id string", [("TEST", malformed_line_id)]
        )
        batch_df = orders_df.selectExpr(
            "string(id) AS order_id", "'1' AS pizza_id"
        ).union(bad_df)
        bronze.append(
            bronze.read().limit(0).unionByName(batch_df, allowMissingColumns=True)
        )
        layers.run_silver(lake, layers.CLEANED)

    for month in range(4):
        ingest_batch(
            spark.range(month * 50_000, (month + 1) * 50_000),
            malformed_line_id=str(month),
        )
    dedup_calls = spy(monkeypatch, runner, "without_known_keys")
    ingest_batch(
        spark.range(200_064, 200_164).union(spark.range(1)), malformed_line_id="0"
    )

    assert count_scanned_rows(dedup_calls[0][1]) <= 50_004
    assert layers.silver_table(lake, layers.CLEANED).read().count() == 200_104


def test_range_filter_covers_all_values_regardless_of_limits(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    keys_df = make_df(spark, "n bigint", zip([None, -(2**63), 5, 6, 9, 2**63 - 1]))
    target_df = spark.range(20).toDF("n")
    assert rows_of(
        target_df.filter(pruning.covering_range_filter(keys_df, "n"))
    ) == list(zip(range(5, 10)))
    assert (
        target_df.filter(pruning.covering_range_filter(keys_df.limit(0), "n")).count()
        == 0
    )
    for max_blocks in (100, 4):
        monkeypatch.setattr(pruning, "MAX_BLOCKS", max_blocks)
        assert keys_df.filter(pruning.covering_range_filter(keys_df, "n")).count() == 6


def test_merge_leaves_most_sample_files_unchanged(spark, large_dir, lake):
    history = LineHistory(lake)
    history.store(read(spark, large_dir, "order_lines"))
    files_before = set(history.table.read().inputFiles())
    history.merge(read(spark, large_dir, "bronze_lines"))
    assert len(files_before & set(history.table.read().inputFiles())) > 0.8 * len(
        files_before
    )


def test_new_date_does_not_rejoin_old_facts(spark, odd_dir, lake, inbox):
    dates = TABLES["stored_dim_date"]
    join = LateDimensionJoin(lake)
    other_sources = [source(spark, odd_dir, name) for name in STORED_STAR_TABLES[1:]]
    is_late = pc.field("date_id") == 20220701
    for batch in (
        dates.filter(~is_late),
        make_table("stored_dim_date", {"date_id": 20220701}),
    ):
        inbox.deliver(batch)
        join.run(inbox.source, *other_sources)
    assert rows_of(join._facts_with_new_pairs(1).select("date_id").distinct()) == [
        (20220701,)
    ]


def test_itemsets_of_skewed_basket_are_distributed_across_tasks(spark, monkeypatch):
    pairs = [(40 * a + b, item) for a in range(40) for b in range(a) for item in (a, b)]
    df = make_df(
        spark, "basket long, item long", [*pairs, *((0, item) for item in range(40))]
    )
    materialize_calls = spy(monkeypatch, itemsets, "materialize")
    assert (
        itemsets.frequent_itemsets(itemsets.Baskets.of(df, "basket", "item"), 2).count()
        == 780
    )

    (triples_df,) = (arg for (arg,) in materialize_calls if "options" in arg.columns)
    partition_sizes = [
        n for _, n in rows_of(triples_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9880 and max(partition_sizes) < 2000


def test_catalog_rewrites_only_changed_partitions(lake, inbox):
    catalog = CurrentCatalog(lake)

    def upsert_and_list_files(*records):
        lines = [
            {
                "pizza_name_id": product,
                "order_date": date(2024, month, 1),
                "unit_price": Decimal(price),
                "ingest_time": datetime(2024, 12, 1),
            }
            for product, month, price in records
        ]
        inbox.deliver(pa.Table.from_pylist(lines, TABLES["order_lines"].schema))
        catalog.run(inbox.source)
        return set(catalog.table.read().inputFiles())

    files_before = upsert_and_list_files(
        ("retired", 2, 7), ("standing", 3, 8), ("quiet", 3, 6)
    )
    updates = [
        ("standing", 5, 9),
        ("standing", 1, 5),
        ("launched", 5, 10),
        ("retired", 2, 7),
    ]
    files_after = upsert_and_list_files(*updates)
    assert {Path(file).parent.name for file in files_before & files_after} == {
        "part=202402"
    }
    assert upsert_and_list_files(*updates) == files_after
    catalog_df = catalog.read().select(
        "pizza_name_id", "unit_price", F.month("first_sold")
    )
    assert rows_of(catalog_df) == [
        ("launched", 10, 5),
        ("quiet", 6, 3),
        ("retired", 7, 2),
        ("standing", 9, 1),
    ]
