"""Load the star schema into the warehouse: quarantine invalid rows, then append missing ones."""

from collections.abc import Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, hour, lit, minute, when

from tillflow.functions import measures
from tillflow.operators.constraints import enforce_schema, conforms_to_schema
from tillflow.operators.dedup import differing_groups, missing_rows
from tillflow.operators.joins import lookup_join
from tillflow.operators.pruning import covering_range_filter
from tillflow.operators.reshape import stack_tables
from tillflow.plans.gold import StarSchema
from tillflow.plans.ledger import LoadLedger
from tillflow.schemas import DIM_DATE, DIM_PIZZA, DIM_TIME, FACT, Columns
from tillflow.sources.files import FileSource
from tillflow.sources.lake import Lake, SnapshotTable
from tillflow.sources.warehouse import TableSpec, Warehouse
from tillflow.workspace import materialize, own_scratch, run_concurrently

# Warehouse tables and their constraints, in StarSchema field order.
STAR_TABLES = [
    TableSpec("dim_date", DIM_DATE, primary_key="date_id"),
    TableSpec("dim_time", DIM_TIME, primary_key="time_id"),
    TableSpec(
        "dim_pizza", DIM_PIZZA, primary_key="pizza_sk", required=("pizza_name_id",)
    ),
    TableSpec(
        "fact_order_item",
        FACT,
        foreign_keys={
            "date_id": "dim_date",
            "time_id": "dim_time",
            "pizza_sk": "dim_pizza",
        },
    ),
]
*DIMENSION_TABLES, FACT_TABLE = STAR_TABLES


def with_clock_parts(star: StarSchema) -> StarSchema:
    """Backfill ``hour`` and ``minute`` in ``dim_time`` for a snapshot that predates them."""
    time_parts = {"hour": hour("order_time"), "minute": minute("order_time")}
    return star._replace(dim_time=star.dim_time.withColumns(time_parts))


def _row_reject_reasons(df: DataFrame, table: TableSpec) -> list[Column]:
    """Build one reject reason expression per row-level check, null where the check passes."""
    null_checks = [when(col(name).isNull(), f"null_{name}") for name in table.required]
    return [*null_checks, when(~conforms_to_schema(df, table.columns), "does_not_fit")]


def validate_dimension(df: DataFrame, table: TableSpec) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a ``reject_reason`` (null if valid).

    If a key has conflicting rows, the correct one cannot be determined, so all are rejected.
    """
    key = table.primary_key
    row_checks = _row_reject_reasons(df, table)
    versions = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    conflicts = (
        versions.groupBy(key).agg(count("*").alias("_versions")).filter("_versions > 1")
    )
    reason = coalesce(
        when(col(key).isNull(), "null_key"),
        when(col("_versions").isNotNull(), "conflicting_key"),
        *row_checks,
    )
    joined = versions.join(conflicts, key, "left")
    return joined.select(*versions.columns, reason.alias("reject_reason"))


def validate_facts(
    df: DataFrame, table: TableSpec, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``reject_reason`` to each fact (null if valid). Null foreign keys are allowed."""
    checks = _row_reject_reasons(df, table)
    joined = df
    for key, dimension in table.foreign_keys.items():
        dimension_keys = dimensions[dimension].select(
            key, lit(True).alias(f"_has_{key}")
        )
        joined = lookup_join(joined, dimension_keys, key, "left")
        checks.append(
            when(expr(f"{key} IS NOT NULL AND _has_{key} IS NULL"), f"unknown_{key}")
        )
    reason = coalesce(*checks).alias("reject_reason")
    return joined.select(*df.columns, expr("1L AS copies"), reason)


def _quarantine_rejected(
    validated: DataFrame, table: TableSpec, lake: Lake
) -> DataFrame:
    """Quarantine rejected rows with their reason and return valid rows in the table's schema."""
    quarantine = SnapshotTable(lake, "rejected", table.name, dict(validated.dtypes))
    quarantine.replace(validated.filter("reject_reason IS NOT NULL"))
    return enforce_schema(
        validated.filter("reject_reason IS NULL"), table.columns
    ).accepted


def _validate_dimensions(dimensions: Sequence[DataFrame]) -> list[DataFrame]:
    def validate(pair: tuple[DataFrame, TableSpec]) -> DataFrame:
        return materialize(validate_dimension(*pair))

    return run_concurrently(
        dimensions[0].sparkSession, validate, zip(dimensions, DIMENSION_TABLES)
    )


def _loadable_dimensions(
    validated_dims: Sequence[DataFrame], lake: Lake
) -> dict[str, DataFrame]:
    pairs = zip(validated_dims, DIMENSION_TABLES)
    accepted = run_concurrently(
        lake.spark, lambda pair: _quarantine_rejected(*pair, lake), pairs
    )
    return {table.name: df for table, df in zip(DIMENSION_TABLES, accepted)}


def validate_star(star: StarSchema, lake: Lake) -> StarSchema:
    """Return the rows of a full star schema snapshot that satisfy all constraints.

    Invalid rows are written to ``rejected/<table>`` in the lake with their reject reason.
    """
    *dimensions, facts = star
    accepted_dims = _loadable_dimensions(_validate_dimensions(dimensions), lake)
    validated = materialize(validate_facts(facts, FACT_TABLE, accepted_dims))
    return StarSchema(
        *accepted_dims.values(), _quarantine_rejected(validated, FACT_TABLE, lake)
    )


def _append_dimensions(
    dimensions: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    def append(table: TableSpec) -> None:
        existing = warehouse.read(table)
        warehouse.append(
            table, dimensions[table.name].join(existing, table.primary_key, "left_anti")
        )

    run_concurrently(dimensions["dim_date"].sparkSession, append, DIMENSION_TABLES)


def append_missing(star: StarSchema, warehouse: Warehouse) -> None:
    """Append rows of a full validated snapshot that the warehouse lacks, dimensions first.

    Existing rows are never modified, so this is idempotent and can resume at any point. Dimension
    rows are matched by primary key. Facts have no key, so identical rows are compared by count on
    the days whose checksums differ. For facts that arrive as new files, ``load`` reads far less.
    """
    _append_dimensions(star._asdict(), warehouse)
    facts = star.fact_order_item
    existing = warehouse.read(FACT_TABLE)
    if not existing.isEmpty():
        date_filter = covering_range_filter(
            differing_groups(facts, existing, "date_id"), "date_id"
        )
        facts = missing_rows(facts.filter(date_filter), existing.filter(date_filter))
    warehouse.append(FACT_TABLE, facts)


def _retract_conflicts(
    validated: DataFrame, table: TableSpec, warehouse: Warehouse, ledger: LoadLedger
) -> None:
    """Delete loaded dimension rows whose keys now conflict, retracting their facts first."""
    key = table.primary_key
    conflicting = validated.filter("reject_reason = 'conflicting_key'")
    stale_keys = warehouse.read(table).select(key).join(conflicting, key, "left_semi")
    if not stale_keys.isEmpty():
        stale_keys = materialize(stale_keys)
        ledger.withdraw(key, stale_keys, FACT_TABLE.foreign_keys)
        warehouse.delete(FACT_TABLE, key, stale_keys)
        warehouse.delete(table, key, stale_keys)


def _missing_facts(
    new_facts: DataFrame, existing: DataFrame, ledger: LoadLedger
) -> DataFrame:
    """Return accepted facts missing from the warehouse on the dates covered by ``new_facts``.

    Comparing against the warehouse instead of relying on the ledger alone prevents duplicates
    after an interrupted load.
    """
    is_empty = existing.isEmpty()
    if is_empty and ledger.is_blank:
        return new_facts
    date_filter = lit(True) if is_empty else covering_range_filter(new_facts, "date_id")
    prior_facts, withdrawn = (
        enforce_schema(df.filter(date_filter), FACT).accepted
        for df in (ledger.accepted(), ledger.withdrawn.read())
    )
    return missing_rows(
        new_facts.union(prior_facts), existing.filter(date_filter).union(withdrawn)
    )


@own_scratch()
def load(
    dimensions: Sequence[DataFrame],
    fact_source: FileSource,
    warehouse: Warehouse,
    lake: Lake,
) -> None:
    """Incrementally load the three dimensions and any new fact files into the warehouse.

    Each new file is validated once, and only facts that are still rejected are retried. If a loaded
    key later conflicts, it is retracted with its facts, so the final state does not depend on how
    the rows were batched. Rejected and retracted rows are quarantined in the lake.
    """
    ledger = open_ledger(lake, dict(fact_source.read().dtypes))
    batch = fact_source.beyond(ledger.files())
    validated_dims = _validate_dimensions(dimensions)
    accepted_dims = _loadable_dimensions(validated_dims, lake)
    for df, table in zip(validated_dims, DIMENSION_TABLES):
        _retract_conflicts(df, table, warehouse, ledger)

    def validate_batch() -> DataFrame:
        candidates = ledger.with_waiting(batch.rows)
        validated = ledger.record(validate_facts(candidates, FACT_TABLE, accepted_dims))
        return _quarantine_rejected(
            validated.withColumn("copies", expr("1L")), FACT_TABLE, lake
        )

    steps = [validate_batch, partial(_append_dimensions, accepted_dims, warehouse)]
    accepted_facts, _ = run_concurrently(lake.spark, call, steps)
    warehouse.append(
        FACT_TABLE, _missing_facts(accepted_facts, warehouse.read(FACT_TABLE), ledger)
    )
    ledger.finish(batch.files)


def open_ledger(lake: Lake, columns: Columns = FACT) -> LoadLedger:
    """Open the fact load ledger for the given columns, widening foreign keys to ``bigint``."""
    key_types = dict.fromkeys(FACT_TABLE.foreign_keys, "bigint")
    return LoadLedger(lake, FACT_TABLE.name, {**columns, **key_types})


def loaded_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema from the warehouse."""
    return StarSchema(*map(warehouse.read, STAR_TABLES))


def table_totals(star: StarSchema) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, plus ``revenue`` for the fact table."""
    row_count = count("*").alias("row_count")
    totals = {name: df.agg(row_count) for name, df in star._asdict().items()}
    totals["fact_order_item"] = star.fact_order_item.agg(row_count, measures.revenue())
    return stack_tables("table_name", totals)


def rejected_totals(lake: Lake) -> DataFrame:
    """Count ``rejected_rows`` per ``table_name`` in the latest validation, including duplicates."""

    def count_rejected(table: TableSpec) -> DataFrame:
        rejected = SnapshotTable(
            lake, "rejected", table.name, {"copies": "bigint"}
        ).read()
        return rejected.agg(measures.total("copies").alias("rejected_rows"))

    return stack_tables(
        "table_name", {table.name: count_rejected(table) for table in STAR_TABLES}
    )
