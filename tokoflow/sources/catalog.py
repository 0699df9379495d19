"""Product catalogue delivered as JSON array files.

Each element holds a product's name, category, price, stock and unit.
Products are numbered in the order of the file names and of the elements
in each file; the SKU is ``PRD-`` plus that number, padded to at least
three digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import numbered

CATALOG_ITEM = ("name STRING, description STRING, category STRING, price DECIMAL(12,2), "
                "stock INT, unit STRING")


def load_catalog(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Products from catalogue file(s) at ``path``, ids and SKUs by position."""
    items = (spark.read.schema(CATALOG_ITEM).json(path, multiLine=True)
             .withColumns({"_file": F.col("_metadata.file_path"), "_element": F.monotonically_increasing_id()}))
    position = F.col("position")
    return numbered(items, [F.col("_file"), F.col("_element")]).select(
        (position + first_id - 1).cast("bigint").alias("product_id"),
        F.format_string("PRD-%03d", position).alias("sku"),
        "name", "description", "price", "stock", "category",
        F.coalesce("unit", F.lit("pcs")).alias("unit"))
