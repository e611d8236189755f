"""The field system's CSV exports.

Values are separated by commas and quoted where needed, a quote inside being doubled;
they may hold line breaks. Nothing between two commas is null, ``""`` is empty text.
Each file starts with a line of column names, in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from demografia.session import stored
from demografia.sources.tables import EPISODE_EXPORT_SCHEMA, table_path

# What the reader returns for "", so that it can be told from null. The character is
# none of Unicode's, so no text holds it.
EMPTY = "\uffff"

FORMAT = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "line",
}


@dataclass
class CsvExport:
    """``episodes`` has the schema of the register; ``misfits`` has the lines that were
    set aside, with file and reason."""

    episodes: DataFrame
    misfits: DataFrame


def read_csv_export(spark: SparkSession, path: str) -> CsvExport:
    """Read all CSV files of an export, exactly as they are.

    Columns are found by their names, file by file. A line is set aside if it has more
    or fewer values than columns (``width``), if its file has no line with the names of
    all columns and no others (``header``), or if its episode_id, year or recorded_at
    can't be read (``value``).
    """
    fields = EPISODE_EXPORT_SCHEMA.fields
    names = EPISODE_EXPORT_SCHEMA.names
    cells = [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} string" for c in [*cells, "line"])
    texts = [F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in cells]
    sorted_names = F.sort_array("cells") == F.array(*map(F.lit, sorted(names)))
    is_header = F.coalesce(F.get("cells", F.lit(0)).isin(names) & sorted_names, F.lit(False))
    # Stored with each line, so that the few headers are read without most other lines.
    rows = stored(
        spark.read.options(**FORMAT)
        .schema(schema)
        .csv(path)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*texts).alias("cells"), "line")
        .withColumn("is_header", is_header)
    )
    # Where each column stands, found once for each file and not for each line.
    places = [F.array_position("names", name).cast("int").alias(f"at_{name}") for name in names]
    headers = stored(
        rows.filter("is_header").groupBy("file").agg(F.max("cells").alias("names")).select("file", *places)
    )

    def value(name: str) -> Column:
        return F.get("cells", F.col(f"at_{name}") - 1)

    typed = [value(f.name).try_cast(f.dataType).alias(f.name) for f in fields]
    unread = [
        value(f.name).isNotNull() & F.col(f.name).isNull() for f in fields if f.dataType != StringType()
    ]
    reason = (
        F.when(F.col("line").isNotNull(), "width")
        .when(F.col(f"at_{names[0]}").isNull(), "header")
        .when(F.greatest(*unread), "value")
    )
    checked = (
        rows.filter("not is_header")
        .join(F.broadcast(headers), "file", "left")
        .select("*", *typed)
        .withColumn("reason", reason)
    )
    line = F.coalesce("line", F.array_join("cells", ",", ""))
    return CsvExport(
        checked.filter("reason is null").select(*names),
        checked.filter("reason is not null").select("file", "reason", line.alias("line")),
    )


def load_csv_export(spark: SparkSession, path: str, register_dir: str) -> DataFrame:
    """Load an export as the register in ``register_dir``, on which all jobs run.

    Writes ``residency_episodes`` and ``misfit_lines`` there as new tables; an existing
    register is not replaced. Returns the episodes.
    """
    export = read_csv_export(spark, path)
    export.misfits.write.parquet(table_path(register_dir, "misfit_lines"))
    export.episodes.write.parquet(table_path(register_dir, "residency_episodes"))
    return spark.read.schema(EPISODE_EXPORT_SCHEMA).parquet(table_path(register_dir, "residency_episodes"))
