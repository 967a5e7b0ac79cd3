"""Declared table models: one typed Silver table per entity, and the Gold tables that it feeds."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeline.functions.text import quoted
from bronzeline.operators.silver import conform_to_schema, project_gold

REJECTS = "_rejects"


@dataclass(frozen=True)
class EntityModel:
    """An entity's Silver columns with their types, and per Gold table its columns with their Silver names."""

    name: str
    columns: dict[str, tuple | None]
    gold: dict[str, dict[str, str]] = field(default_factory=dict)

    def silver(self, raw: DataFrame, keep: list[str]) -> DataFrame:
        """Typed rows with ``_rejects``, the columns whose text failed to convert."""
        return conform_to_schema(raw, [(c, c, how) for c, how in self.columns.items()], required=(), keep=keep)


def split_by_entity(df: DataFrame, entity: str, models: list[EntityModel], path: str) -> None:
    """Write the rows of all declared entities once, each entity in a folder of its own."""
    df.where(F.col(entity).isin([m.name for m in models])).write.partitionBy(entity).parquet(path)


def write_models(
    spark: SparkSession, landed: DataFrame, entity: str, key: str, models: list[EntityModel], silver_path: str, gold_path: str, split_path: str,
) -> None:
    """Write every entity's Silver table and its Gold tables below the two folders.

    Landed rows are read once and split by entity; each table is then made from
    its own entity's rows only. Every model's types are checked before the first write.
    """
    typed = {m.name: m.silver(landed, [key]) for m in models}  # raises on an unknown type
    split_by_entity(landed, entity, models, split_path)
    split = spark.read.schema(landed.schema).parquet(split_path)
    for model in models:
        silver = f"{silver_path}/{model.name}"
        model.silver(split.where(F.col(entity) == model.name), [key]).write.parquet(silver)
        rows = spark.read.schema(typed[model.name].schema).parquet(silver)
        for table, columns in model.gold.items():
            project_gold(rows, [(source, name) for name, source in columns.items()]).write.parquet(f"{gold_path}/{table}")


def published_rows(spark: SparkSession, key: str, models: list[EntityModel], silver_path: str) -> DataFrame:
    """One row per Silver row and Gold table it feeds: ``key``, ``gold_table``, all Gold columns and ``_rejects``.

    Columns of other Gold tables are NULL; ``_rejects`` names the table's own columns that failed to convert.
    """
    parts = []
    for model in models:
        silver = spark.read.parquet(f"{silver_path}/{model.name}")
        for table, columns in model.gold.items():
            failed = [F.when(F.array_contains(REJECTS, source), F.lit(name)) for name, source in columns.items()]
            parts.append(silver.select(
                key, F.lit(table).alias("gold_table"), *[quoted(source).alias(name) for name, source in columns.items()],
                F.array_compact(F.array(*failed)).alias(REJECTS),
            ))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = dict.fromkeys(name for m in models for columns in m.gold.values() for name in columns)
    return rows.select(key, "gold_table", *map(quoted, names), REJECTS)
