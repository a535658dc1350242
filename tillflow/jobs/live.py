"""Streaming jobs. Each processes all available input and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillflow.jobs.inputs import STORED_STAR_TABLES, get_job_lake, source
from tillflow.schemas import LINE_KEY
from tillflow.streaming import layers, rollups
from tillflow.streaming.catalog import CurrentCatalog
from tillflow.streaming.heavy_hitters import HeavyHitters
from tillflow.streaming.hourly import HourlyRevenue
from tillflow.streaming.late_join import LateDimensionJoin
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.quarantine import MessageValidator
from tillflow.streaming.retries import RetryDeduplicator
from tillflow.streaming.star_join import LookupStar
from tillflow.streaming.tickets import KitchenTickets


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate topic messages against the schema and return those quarantined, with reasons."""
    validator = MessageValidator(get_job_lake(spark))
    validator.run(source(spark, data_dir, "topic_messages"))
    return validator.quarantine.read().select(
        "msg_partition", "msg_offset", "reason", "missing_fields"
    )


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries within one hour and return the retained message count per order line."""
    deduplicator = RetryDeduplicator(get_job_lake(spark))
    deduplicator.run(source(spark, data_dir, "topic_messages"))
    return deduplicator.passed.read().groupBy(*LINE_KEY).agg(count("*").alias("passed"))


def stream_sliding_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and orders in 30-minute windows that slide every 10 minutes."""
    order_rate = rollups.SlidingOrderRate(get_job_lake(spark))
    order_rate.run(source(spark, data_dir, "topic_messages"))
    return order_rate.table.read().drop("window_date")


def stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed kitchen tickets, sessionized with a five-minute inactivity gap."""
    tickets = KitchenTickets(get_job_lake(spark))
    tickets.run(source(spark, data_dir, "topic_messages"))
    return tickets.read().drop("is_open")


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lake's nine streams and report each one's throughput, backlog, state and alert."""
    lake = get_job_lake(spark)
    monitor = Monitor(lake)
    layers.run_lake(lake, source(spark, data_dir, "topic_messages"), run=monitor.drain)
    return monitor.table.read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by order hour, counting lines more than two hours late separately."""
    hourly = HourlyRevenue(get_job_lake(spark))
    hourly.run(source(spark, data_dir, "order_lines"))
    return hourly.table.read()


def stream_daily_kpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily KPIs per channel, updating them for late-arriving order lines."""
    kpis = rollups.DailyChannelKpis(get_job_lake(spark))
    kpis.run(source(spark, data_dir, "order_lines"))
    return kpis.table.read().drop("line_count")


def stream_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products of each week."""
    best_sellers = rollups.WeeklyBestSellers(get_job_lake(spark))
    best_sellers.run(source(spark, data_dir, "order_lines"))
    return best_sellers.table.read()


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear in at least 1% of order lines, using 1,000 counters."""
    heavy_hitters = HeavyHitters(get_job_lake(spark), "pizza_name_id")
    heavy_hitters.run(source(spark, data_dir, "order_lines"))
    return heavy_hitters.above(0.01).toDF("pizza_name_id", "approx_lines")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest price, name and category into the catalog."""
    catalog = CurrentCatalog(get_job_lake(spark))
    catalog.run(source(spark, data_dir, "order_lines"))
    return catalog.read()


def stream_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a stream, looking up keys in incrementally loaded dimensions."""
    star = LookupStar(get_job_lake(spark))
    star.run(source(spark, data_dir, "order_lines"))
    return star.fact.read()


def stream_late_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored facts to their dimensions, reading all four tables as streams."""
    dimension_join = LateDimensionJoin(get_job_lake(spark))
    dimension_join.run(*(source(spark, data_dir, name) for name in STORED_STAR_TABLES))
    return dimension_join.table.read()
