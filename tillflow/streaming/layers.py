"""Bronze, silver and gold streaming jobs, and the end-to-end pipeline from topic to warehouse."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from tillflow import schemas
from tillflow.functions import ColumnOrName
from tillflow.functions.products import ProductKey, surrogate_key
from tillflow.plans import gold, loading, silver
from tillflow.plans.bronze import bronze_rows
from tillflow.plans.editions import Edition
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake
from tillflow.sources.plain import PlainTable, open_sink_table
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.runner import (
    HopRunner,
    Hop,
    RunReport,
    drain,
    finish,
    start_append,
)

CLEANED = "silver_pizza_cleaned"
ORDER_ITEMS = "silver_order_items"
CATALOG = "silver_pizza_catalog"
TIMESTAMPS = "silver_timestamp"

SILVER_TABLES = {
    CLEANED: {**schemas.CLEANED, **schemas.RAW_KEY},
    ORDER_ITEMS: schemas.ORDER_ITEMS,
    CATALOG: schemas.CATALOG,
    TIMESTAMPS: schemas.TIMESTAMPS,
}

FACT = "fact_order_item"

GOLD_TABLES = {table.name: table.columns for table in loading.STAR_TABLES}

_PRODUCT_COLUMNS = ("pizza_name_id", *schemas.PRODUCT_ATTRIBUTES)


def bronze_table(lake: Lake) -> AppendTable:
    """Open the raw bronze table, which has one row per message."""
    return open_sink_table(lake, "bronze", "pizza_sales", schemas.BRONZE)


def silver_table(lake: Lake, name: str, edition: Edition | None = None) -> AppendTable:
    """Open one of ``SILVER_TABLES``, defaulting to the current edition."""
    edition_lake = (edition or Edition.current(lake)).within(lake)
    return open_sink_table(edition_lake, "silver", name, SILVER_TABLES[name])


def gold_table(lake: Lake, name: str, edition: Edition | None = None) -> AppendTable:
    """Open one of ``GOLD_TABLES``, defaulting to the current edition."""
    edition_lake = (edition or Edition.current(lake)).within(lake)
    return open_sink_table(edition_lake, "gold", name, GOLD_TABLES[name])


def read_gold_star(lake: Lake) -> gold.StarSchema:
    """Read a snapshot of the four gold tables."""
    edition = Edition.current(lake)
    return gold.StarSchema(
        **{name: gold_table(lake, name, edition).read() for name in GOLD_TABLES}
    )


def _resolve_table_names(
    names: Collection[str], valid_names: Collection[str], layer: str
) -> Collection[str]:
    """Return ``names``, or all valid names if empty. Raise ``ValueError`` for an unknown name."""
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {layer} table {name!r}; choose from {', '.join(valid_names)}"
            )
    return names or valid_names


def run_bronze(
    lake: Lake,
    topic: Source,
    ingest_time: ColumnOrName | None = None,
    run: HopRunner = drain,
) -> list[RunReport]:
    """Append new messages to bronze. ``ingest_time`` defaults to the processing time."""
    return run(
        Hop(topic, bronze_table(lake), partial(bronze_rows, ingest_time=ingest_time))
    )


def cleaning_hop(lake: Lake, bronze: Source, edition: Edition | None = None) -> Hop:
    """Build the hop from bronze to cleaned lines. It drops duplicates however late they arrive."""
    edition = edition or Edition.current(lake)
    clean = partial(silver.clean, date_forms=edition.date_forms)
    cleaned = silver_table(lake, CLEANED, edition)
    return Hop(bronze, cleaned, clean, keys=tuple(schemas.RAW_KEY), serial="order_id")


def run_silver(
    lake: Lake,
    *names: str,
    bronze: Source | None = None,
    run: HopRunner = drain,
    edition: Edition | None = None,
) -> list[RunReport]:
    """Incrementally update the named silver tables (all four by default) from bronze.

    The cleaned table is always updated first. The others stream from it, so bronze is deduplicated
    only once. ``bronze`` overrides the lake's bronze table as the input.
    """
    selected = _resolve_table_names(names, SILVER_TABLES, "silver")
    edition = edition or Edition.current(lake)
    cleaned, items, catalog, timestamps = (
        silver_table(lake, name, edition) for name in SILVER_TABLES
    )
    catalog_columns = [*_PRODUCT_COLUMNS, *silver.CLEANED_ORDER]
    derived_hops = [
        Hop(cleaned, items, silver.order_items),
        Hop(
            cleaned,
            catalog,
            silver.catalog,
            keys=["pizza_name_id"],
            reads=catalog_columns,
        ),
        Hop(cleaned, timestamps, silver.timestamps),
    ]
    reports = run(cleaning_hop(lake, bronze or bronze_table(lake), edition))
    return reports + run(*(hop for hop in derived_hops if hop.table.name in selected))


def _gold_hops(
    lake: Lake, lines: Source | None, key: ProductKey, edition: Edition
) -> list[Hop]:
    dim_date, dim_time, dim_pizza, fact = (
        gold_table(lake, name, edition) for name in GOLD_TABLES
    )
    if lines is None:
        _, items, catalog, timestamps = (
            silver_table(lake, name, edition) for name in SILVER_TABLES
        )
        product_hop = Hop(catalog, dim_pizza, partial(gold.product_dimension, key=key))
    else:
        timestamps = items = lines
        build_products = partial(gold.first_seen_products, key=key)
        input_columns = [*_PRODUCT_COLUMNS, "ingest_time"]
        product_hop = Hop(
            lines,
            dim_pizza,
            build_products,
            keys=["pizza_name_id"],
            reads=input_columns,
        )
    return [
        Hop(
            timestamps,
            dim_date,
            gold.date_dimension,
            keys=["date_id"],
            reads=["order_date"],
        ),
        Hop(
            timestamps,
            dim_time,
            gold.time_dimension,
            keys=["time_id"],
            reads=["order_time"],
        ),
        product_hop,
        Hop(items, fact, partial(gold.fact, key=key)),
    ]


def run_gold(
    lake: Lake,
    *names: str,
    lines: Source | None = None,
    product_key: ProductKey = surrogate_key,
    run: HopRunner = drain,
    edition: Edition | None = None,
) -> list[RunReport]:
    """Incrementally update the named gold tables (all four by default) from silver.

    If the fact table is selected, the three dimensions are updated first, and again afterwards if
    lines may have arrived in between, so every foreign key has a dimension row on return. ``lines``
    overrides the lake's silver tables with a single source of typed order lines. ``product_key``
    must not change for the lifetime of the lake.
    """
    selected = _resolve_table_names(names, GOLD_TABLES, "gold")
    *dimension_hops, fact_hop = _gold_hops(
        lake, lines, product_key, edition or Edition.current(lake)
    )
    if FACT not in selected:
        return run(*(hop for hop in dimension_hops if hop.table.name in selected))
    files_before = set(fact_hop.source.read().inputFiles())
    reports = run(*dimension_hops) + run(fact_hop)
    is_unchanged = files_before and files_before == set(
        fact_hop.source.read().inputFiles()
    )
    return reports if is_unchanged else reports + run(*dimension_hops)


def reprocess(lake: Lake, date_forms: Sequence[str], run: HopRunner = drain) -> Edition:
    """Rebuild silver and gold by replaying bronze with different accepted date formats.

    The new edition is built alongside the old one, with its own checkpoints and deduplication
    state. Readers and later runs switch to it only once it is complete. Rerun after a failure.
    """
    current = Edition.current(lake)
    if current.date_forms == tuple(date_forms):
        return current
    edition = Edition(current.number + 1, tuple(date_forms))
    run_silver(lake, run=run, edition=edition)
    run_gold(lake, run=run, edition=edition)
    edition.publish(lake)
    return edition


def migrate(table: AppendTable, target_format: str) -> PlainTable:
    """Incrementally copy a table to a sibling table in ``target_format``."""
    target_lake = replace(table.lake, format=target_format)
    target_table = PlainTable(
        target_lake, table.layer, f"{table.name}_{target_format}", table.columns
    )
    finish(start_append(table.stream(), target_table))
    return target_table


def load_warehouse(lake: Lake, warehouse: Warehouse, work: Lake | None = None) -> None:
    """Load the gold rows that are missing from the warehouse and satisfy its constraints.

    Rejected rows and the load history are written to ``work``, which is required if ``lake`` does
    not support commits.
    """
    edition = Edition.current(lake)
    *dimensions, facts = (gold_table(lake, name, edition) for name in GOLD_TABLES)
    work = edition.within(work or lake)
    if not lake.holds_files:
        # For these formats, new rows can only be identified through a streaming read.
        staged_facts = AppendTable(work, "state", f"arrived_{FACT}", facts.columns)
        finish(start_append(facts.stream(), staged_facts))
        facts = staged_facts
    loading.load([table.read() for table in dimensions], facts, warehouse, work)


def run_lake(lake: Lake, topic: Source, run: HopRunner = drain) -> list[RunReport]:
    """Run bronze, silver and gold in that order, stopping at the first failure.

    The broker timestamp is used as ``ingest_time``, so deduplication keeps the same records when
    the lake is rebuilt from the topic.
    """
    return [
        *run_bronze(lake, topic, ingest_time="msg_time", run=run),
        *run_silver(lake, run=run),
        *run_gold(lake, run=run),
    ]


def run_all(
    lake: Lake,
    topic: Source,
    warehouse: Warehouse,
    run: HopRunner = drain,
    work: Lake | None = None,
) -> list[RunReport]:
    """Run the lake's layers, then load the warehouse. Safe to rerun after any interruption."""
    reports = run_lake(lake, topic, run)
    load_warehouse(lake, warehouse, work)
    return reports
