"""Bring all layers up to date from newly arrived raw files.

Bronze feeds are appended by streams. Every later table is built from catalog tables
that an earlier stage wrote, and remembers which versions of them it was built from.
A run keeps tables whose inputs are still the same, so a run without new files only
counts rows, and one that follows a stop goes on with the first table that is out of date.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import clustering, content, prepare, rfm
from basketry.plans.common import materialized
from basketry.plans.recommend import hybrid_ranking
from basketry.plans.reports import REVIEW_INTERACTIONS_SQL
from basketry.plans.segmentation import CLEAN_ORDERS_SQL, RFM_SEGMENTS_GOLD_SQL
from basketry.plans.streams import feed_source, stream_progress, stream_root
from basketry.session import run_path
from basketry.sources import ingest
from basketry.sources.feeds import FEEDS, load_tables
from basketry.sources.sinks import save_table, table_name, table_version

#: Property of a catalog table: the versions of the tables it was built from, and its own.
BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Stage:
    """A table, the catalog tables that it is built from, and how."""
    layer: str
    name: str
    inputs: Sequence[tuple[str, str]]
    build: Callable[..., DataFrame]


def _clusters(gold: DataFrame) -> DataFrame:
    model_path = run_path(gold.sparkSession, "models", "rfm_kmeans")
    assigned, _ = clustering.fit_rfm_clusters(gold, model_path=model_path)
    return assigned.select("customer_id", "recency", "frequency", "monetary", "segment", "cluster")


def _recommendations(orders: DataFrame, items: DataFrame, reviews: DataFrame, products: DataFrame,
                     translation: DataFrame) -> DataFrame:
    interactions = materialized(prepare.review_interactions(orders, items, reviews))
    vectors = content.product_vectors(prepare.translate_categories(products, translation))
    return hybrid_ranking(interactions, vectors)


def _bronze(*names: str) -> list[tuple[str, str]]:
    return [("bronze", name) for name in names]


STAGES = [
    Stage("silver", "clean_orders", _bronze("orders_dataset", "customers_dataset", "order_items_dataset"), prepare.clean_orders),
    Stage("gold", "rfm", [("silver", "clean_orders")], rfm.rfm_segments),
    Stage("gold", "clusters", [("gold", "rfm")], _clusters),
    Stage("gold", "final_hybrid_recommendations",
          _bronze("orders_dataset", "order_items_dataset", "order_reviews_dataset", "products_dataset",
                  "product_category_name_translation"), _recommendations),
]


def refresh_table(spark: SparkSession, stage: Stage, rows: dict[tuple[str, str], int]) -> int:
    """Rebuild a stage's table if its inputs changed, and return its number of rows.

    ``rows`` are those of the tables before it: bronze tables only grow, so their
    place and number of rows tell their version. Others have a folder for each version.
    """
    full = table_name(stage.layer, stage.name)
    inputs = ";".join(f"{table_version(spark, *source)}:{rows[source]}" for source in stage.inputs)
    if table_version(spark, stage.layer, stage.name, BUILT_FROM) != f"{inputs}>{table_version(spark, stage.layer, stage.name)}":
        tables = load_tables(spark, {name: table_name(layer, name) for layer, name in stage.inputs})
        save_table(stage.build(*tables.values()), stage.name, layer=stage.layer)
        built = f"{inputs}>{table_version(spark, stage.layer, stage.name)}"
        spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{BUILT_FROM}' = '{built}')")
    return spark.table(full).count()


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new raw files to the bronze tables, rebuild what depends on them, and report the
    rows of every table: ``layer, table_name, row_count``.

    A failed stage fails the run; the tables after it keep their last version.
    """
    sources = {name: feed_source(data_dir, name) for name in FEEDS}
    counted = ingest.ingest_all(spark, sources, stream_progress(spark, data_dir, "layers"), fmt="parquet",
                                location_root=posixpath.join(stream_root(spark, data_dir), "layers"))
    rows = {("bronze", row["table_name"]): row["bronze_rows"] for row in counted.collect()}
    for stage in STAGES:
        rows[stage.layer, stage.name] = refresh_table(spark, stage, rows)
    return spark.createDataFrame([(*table, count) for table, count in rows.items()],
                                 "layer string, table_name string, row_count long").orderBy(
        F.array_position(F.lit(["bronze", "silver", "gold"]), F.col("layer")), "table_name")


# Reference SQL (DuckDB dialect) over all files that have arrived.
REFRESH_ALL_LAYERS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in sorted(FEEDS)) + f"""
UNION ALL SELECT 'silver', 'clean_orders', count(*) FROM ({CLEAN_ORDERS_SQL})
UNION ALL SELECT 'gold', 'rfm', count(*) FROM ({RFM_SEGMENTS_GOLD_SQL})
UNION ALL SELECT 'gold', 'clusters', count(*) FROM ({RFM_SEGMENTS_GOLD_SQL}) WHERE customer_id IS NOT NULL
UNION ALL SELECT 'gold', 'final_hybrid_recommendations', CAST(coalesce(sum(least(10, products)), 0) AS BIGINT) FROM (
  SELECT count(DISTINCT product_id) AS products FROM ({REVIEW_INTERACTIONS_SQL}) GROUP BY customer_id)"""
