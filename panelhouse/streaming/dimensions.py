"""The three dimensions, kept current while master rows arrive as streams.

Each micro-batch is a small Type 1 upsert into what the batches before it published. A row's
place in its master decides which one counts, not when it arrives, so the places that gave a
dimension its attributes are published with it. So is the batch's number: a batch that was
published but is replayed, because the stream stopped before it noted so, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.operators import dimensions as dims
from panelhouse.operators import quality
from panelhouse.operators.dimensions import SOURCE_ORDER, DimensionSpec
from panelhouse.plans.observations import GRID_SQL
from panelhouse.plans.warehouse import DIMENSIONS_SQL, stored_dimensions
from panelhouse.sources.masters import repair_area_master, repair_year_master
from panelhouse.sources.store import TableStore
from panelhouse.sources.tables import SCHEMAS, read_table
from panelhouse.streaming.observations import stream_folder

MASTERS = {"dim_year": "year_master", "dim_location": "area_master", "dim_indicator": "indicator_master"}


def source_of(spec: DimensionSpec, income: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """From master rows to rows of the dimension. A year or area code that is null or not a
    number raises, which stops the stream before the batch is published."""
    return {
        "dim_year": lambda rows: dims.year_source(repair_year_master(rows)),
        "dim_location": lambda rows: dims.location_source(dims.area_with_income(repair_area_master(rows), income)),
        "dim_indicator": dims.indicator_source,
    }[spec.name]


def upsert_in_order(before: DataFrame, winners: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``before`` with the attributes of ``winners`` whose place is no earlier than the one that
    each row's attributes came from. Both have the source's order columns; unseen keys get the
    ids after the largest, from 0 if there is none."""
    order = SOURCE_ORDER[spec.name]
    values = [*spec.attributes, *order]
    new = winners.select(F.col(spec.key).alias("_key"), F.struct(*values).alias("_new"), F.struct(*order).alias("_place"))
    later = F.col("_place").isNotNull() & (F.col(order[0]).isNull() | (F.col("_place") >= F.struct(*order)))
    kept = before.join(new, before[spec.key] == new["_key"], "left").select(
        "id", spec.key, *[F.when(later, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in values])
    largest = before.agg(F.max("id")).first()[0]
    unseen = dims.number_new_rows(winners.join(before, spec.key, "left_anti"), order[0], spec.fixed_size)
    first = -1 if largest is None else largest
    return kept.unionByName(unseen.select((F.col("_seq") + first).cast("long").alias("id"), spec.key, *values))


class StreamedDimension:
    """One dimension in ``store``: its current rows, and how a batch of master rows changes them."""

    def __init__(self, store: TableStore, spec: DimensionSpec, stored: DataFrame, income: DataFrame):
        self.store, self.spec, self.stored = store, spec, stored
        self.source = source_of(spec, income)
        self.places, self.progress = f"{spec.name}_places", f"{spec.name}_batches"

    def current(self) -> DataFrame:
        found = self.store.read_current(self.spec.name)
        return self.stored if found is None else found

    def last_batch(self) -> int:
        found = self.store.read_current(self.progress)
        return -1 if found is None else found.first()["batch"]

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Upsert a batch of master rows and publish the dimension, unless that was done before."""
        if batch <= self.last_batch():
            return
        spec, order = self.spec, SOURCE_ORDER[self.spec.name]
        places = self.store.read_current(self.places)
        if places is None:
            before = self.current().withColumns({c: F.lit(None).cast("long") for c in order})
        else:
            before = self.current().join(places, "id", "left")
        after = upsert_in_order(before, dims.winning_source_rows(self.source(rows), spec), spec)
        run = self.store.new_run()
        run.write(f"{spec.name}_upserted", after)
        after = run.read(f"{spec.name}_upserted")
        run.write(spec.name, dims.dimension_table(after, spec))
        run.write(self.places, after.select("id", *order).where(F.col(order[0]).isNotNull()))
        run.write(self.progress, rows.sparkSession.createDataFrame([(batch,)], "batch long"))
        run.publish()


def follow(dimension: StreamedDimension, rows: DataFrame, checkpoint: str) -> None:
    """Apply all master rows that have arrived in the stream ``rows``, then stop."""
    query = (rows.writeStream.foreachBatch(dimension.apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def attribute_rows(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(dimension, business_key, id, column_name, value) for each attribute of each row."""
    return dimension.unpivot(["id", spec.key], list(spec.attributes), "column_name", "value").select(
        F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("business_key"), "id", "column_name", "value")


def stream_dimension_upserts_job(spark: SparkSession, root: str) -> DataFrame:
    """Catch up with the master rows under ``root`` and return the dimensions' attributes.

    An income name whose area hasn't arrived doesn't stop a stream. Those that have none in
    the end are published as the table ``income_without_area``.
    """
    output, checkpoint = stream_folder(spark, "dimensions", root)
    store, income = TableStore(spark, output), read_table(spark, root, "income_master")
    stored, result = stored_dimensions(spark, root), []
    for spec in dims.DIMENSIONS:
        dimension = StreamedDimension(store, spec, stored[spec.name], income)
        master = MASTERS[spec.name]
        # As a pattern, the path may be a single file as well as a folder of arriving files.
        arriving = spark.readStream.schema(SCHEMAS[master]).parquet(f"{root}/{master}.parque[t]")
        follow(dimension, arriving, f"{checkpoint}/{spec.name}")
        result.append(attribute_rows(dimension.current(), spec))
    run = store.new_run()
    run.write("income_without_area", quality.check_foreign_key(income, read_table(spark, root, "area_master")))
    run.publish()
    return reduce(DataFrame.unionByName, result)


# Reference SQL (DuckDB dialect) for the job above: the dimensions after one upsert of everything.

def _attributes_sql(spec: DimensionSpec, name: str) -> str:
    return " UNION ALL ".join(f"SELECT '{spec.name}' AS dimension, {spec.key} AS business_key, id, '{a}' AS column_name, {a} AS value FROM {name}"
                              for a in spec.attributes)


STREAM_DIMENSION_UPSERTS_SQL = f"WITH {GRID_SQL},{DIMENSIONS_SQL} " + " UNION ALL ".join(
    _attributes_sql(spec, name) for spec, name in zip(dims.DIMENSIONS, ("up_year", "up_loc", "up_ind")))
