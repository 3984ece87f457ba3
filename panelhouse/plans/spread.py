"""How unequal the areas are in each indicator and year, and how much of it lies between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.operators.ranking import ranked_histogram
from panelhouse.operators.reshape import keep_last
from panelhouse.plans.observations import DENSE_SQL, GRID_SQL, SELECTED_OBSERVATIONS_SQL, prepare
from panelhouse.sources.store import materialize

GROUP = ["indicator_code", "year"]


def area_spread(population: DataFrame, regions: DataFrame) -> DataFrame:
    """Per indicator and year: ``n_areas``, ``mean_value``, ``gini`` and ``region_share``.

    ``population`` has a row for each value (``area_code``, ``indicator_code``, ``year``,
    ``value``). An area with several counts once, with their mean. ``regions`` gives each
    ``area_code`` its ``region``; null is a region of its own. The Gini coefficient comes from
    the ranks of a histogram, so no group is sorted in one task. It is null unless the mean is
    positive. ``region_share`` is the variance between regions over that between areas, null
    if all areas are equal or lie in one region.
    """
    areas = materialize(population.groupBy(*GROUP, "area_code").agg(F.avg("value").alias("value")).join(regions, "area_code", "left"))
    # Of n sorted values, the i-th counts 2i - n - 1 times in the sum of all differences.
    times = F.col("n_rows") * (2 * F.col("rows_before") + F.col("n_rows") - F.col("group_size"))
    differences = ranked_histogram(areas, GROUP, "value").groupBy(*GROUP).agg(F.sum(F.col("value") * times).alias("differences"))

    by_region = areas.groupBy(*GROUP, "region").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    whole = areas.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_areas"), F.avg("value").alias("mean_value"), F.var_pop("value").alias("variance"),
        (F.min("value") == F.max("value")).alias("equal"))
    between = by_region.join(whole, GROUP).groupBy(*GROUP).agg(
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("mean_value"), 2)).alias("between"), F.count(F.lit(1)).alias("regions"))
    gini = F.col("differences") / (F.col("n_areas") * F.col("n_areas") * F.col("mean_value"))
    share = F.try_divide("between", F.col("variance") * F.col("n_areas"))
    return whole.join(differences, GROUP).join(between, GROUP).select(
        *GROUP, "n_areas", "mean_value", F.when(F.col("mean_value") > 0, gini).alias("gini"),
        F.when(~F.col("equal") & (F.col("regions") > 1), share).alias("region_share"))


def area_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """The spread of all areas but the national total, by the region of each code's last master row."""
    prep = prepare(spark, root)
    regions = keep_last(prep.masters.area.select("area_code", F.col("id_region").alias("region"), "row_no"), ["area_code"], ["row_no"])
    return area_spread(prep.population, regions.drop("row_no"))


# Reference SQL (DuckDB dialect) for the job above, over views named like the input tables.

AREA_SPREAD_SQL = f"""WITH {SELECTED_OBSERVATIONS_SQL},{GRID_SQL},{DENSE_SQL},
region AS (SELECT area_code, id_region FROM area_m QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY row_no DESC) = 1),
x AS (SELECT indicator_code, year, area_code, id_region, avg(value) AS v FROM pop JOIN region USING (area_code) GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_code, year ORDER BY v) AS i, count(*) OVER w AS n, avg(v) OVER w AS mean,
         avg(v) OVER (PARTITION BY indicator_code, year, id_region) AS region_mean
  FROM x WINDOW w AS (PARTITION BY indicator_code, year))
SELECT indicator_code, year, count(*) AS n_areas, any_value(mean) AS mean_value,
       CASE WHEN any_value(mean) > 0 THEN sum(v * (2 * i - n - 1)) / (count(*) * count(*) * any_value(mean)) END AS gini,
       CASE WHEN min(v) < max(v) AND count(DISTINCT coalesce(id_region, '(none)')) > 1
            THEN sum((region_mean - mean) ** 2) / sum((v - mean) ** 2) END AS region_share
FROM placed GROUP BY indicator_code, year"""
