"""Raw tables that gain a column by themselves when their source adds a field.

The fields of a table are listed beside it. A load compares the payloads' fields
with that list, adds the unknown ones to it, and writes them as nullable text
columns from then on; files written earlier simply lack them and read as null.
Curated tables name the columns they take, so a new field stays out of them until
somebody has reviewed it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import jsonval as J
from eventide.sources.steps import StepTables

FIELDS = "raw_table string, field string, column string, first_day date"


class GrowingTables:
    """Raw tables of declared columns (as DDL, with ``_payload`` and ``_ingested_at``) below ``root``."""

    def __init__(self, spark: SparkSession, root: str, columns: dict[str, str]):
        self.columns = columns
        self.steps = StepTables(spark, root, {"fields": FIELDS} | columns)

    def fields(self, table: str) -> dict[str, tuple[str | None, object]]:
        """Column and first day of each field seen so far; both are null for fields of the first load."""
        rows = self.steps.read("fields").where(F.col("raw_table") == table).collect()
        return {r.field: (r.column, r.first_day) for r in rows}

    def load(self, table: str, rows: DataFrame, step: str) -> list[str]:
        """Add a batch of rows, once, whatever fields its payloads have; returns the fields that are new.

        A batch may span several days: a field then counts from the first day
        that has it. The fields of a table's first batch aren't new.
        """
        if self.steps.finished(f"{table} {step}"):
            return []
        known = self.fields(table)
        found = rows.select(F.to_date("_ingested_at").alias("day"), F.explode(J.keys(F.col("_payload"))).alias("field"))
        found = found.groupBy("field").agg(F.min("day").alias("day")).collect()  # as few as the source has fields
        added = sorted((r.day, r.field) for r in found if r.field not in known)
        taken = {name.split()[0].lower() for name in self.columns[table].split(", ")} | {"version"}
        taken |= {column.lower() for column, _ in known.values() if column}
        listed = []
        for day, field in added:
            column = field if field.isidentifier() and field.isascii() and field.lower() not in taken else f"field_{len(known) + len(listed)}"
            taken.add(column.lower())
            listed.append((table, field, column, day) if known else (table, field, None, None))
        known |= {field: (column, day) for _, field, column, day in listed}
        values = F.when(J.keys(F.col("_payload")).isNotNull(), F.from_json("_payload", "map<string,string>"))
        new_columns = [values.getItem(field).alias(column) for field, (column, _) in known.items() if column]
        version = self.steps.new_version()
        self.steps.append(table, rows.select("*", *new_columns), version)
        self.steps.append("fields", self.steps.spark.createDataFrame(listed, FIELDS), version)
        self.steps.finish(f"{table} {step}", version)
        return [field for _, field, column, _ in listed if column]

    def read(self, table: str) -> DataFrame:
        """All loaded rows, with the columns that the table has by now."""
        grown = [f"`{column}` string" for column, _ in self.fields(table).values() if column]
        self.steps.tables[table] = ", ".join([self.columns[table], *grown, "version string"])
        return self.steps.read(table).drop("version")

    def new_fields(self) -> DataFrame:
        """For review: each new field's rows and filled values on every loaded day since it came up."""
        reports = [self.steps.spark.createDataFrame([], "raw_table string, field string, day date, records bigint, filled bigint")]
        for table in self.columns:
            new = {field: (column, day) for field, (column, day) in self.fields(table).items() if column}
            if new:
                days = self.read(table).groupBy(F.to_date("_ingested_at").alias("day")).agg(
                    F.count(F.lit(1)).alias("records"), *[F.count(column).alias(column) for column, _ in new.values()])
                each = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(day).alias("since"), F.col(column).alias("filled"))
                                 for field, (column, day) in new.items()])
                reports.append(days.select("day", "records", F.inline(each)).where("day >= since").select(
                    F.lit(table).alias("raw_table"), "field", "day", "records", "filled"))
        return reduce(DataFrame.unionByName, reports)
