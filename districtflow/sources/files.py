"""Reading raw text exports: delimited tables, hourly series files and PV orientation matrices.

Simulators and weather services deliver one text file per building, weather
year or orientation set, where the line number is the hour. These readers turn a
folder of such files into long tables that the operators take, with columns
resolved by name from each file's own header, so files whose columns come in
another order are never bound by position.

Each file becomes one row of text (files are one year of hours, a few hundred
kilobytes), is split into numbered lines and then into cells; files are read in
parallel, one task per file group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

TYPES = {"string", "double", "int", "bigint", "long", "boolean", "date", "timestamp", "timestamp_ntz"}


def _check_types(columns: dict[str, str]) -> None:
    unknown = {c: t for c, t in columns.items() if t not in TYPES}
    if unknown:
        raise ValueError(f"unsupported column types: {unknown}")


def path_names(path: Column, n: int) -> Column:
    """The last ``n`` names of a file's path, with umlauts and blanks as they are on disk."""
    # In a URI a plus sign is a plus sign; url_decode would make it a blank.
    return F.transform(F.slice(F.split(path, "/"), -n, n), lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def read_delimited(spark: SparkSession, path: str, columns: dict[str, str], sep: str = ",",
                   encoding: str = "UTF-8", multi_line: bool = False) -> DataFrame:
    """A delimited table with a header line; ``columns`` (name -> type) are selected by name.

    With ``multi_line``, quoted text may hold line breaks; a quote in it is written twice.

    Fails when a wanted column is missing, and when a file's header differs from
    the first file's (Spark then checks every header instead of binding columns
    by position). Values are cast leniently: text that is not a number becomes null.
    """
    _check_types(columns)
    quoting = {"multiLine": True, "escape": '"'} if multi_line else {}
    header = spark.read.options(header=True, sep=sep, encoding=encoding, inferSchema=False, **quoting).csv(path).schema
    missing = [c for c in columns if c not in header.fieldNames()]
    if missing:
        raise ValueError(f"columns {missing} missing in {path}")
    df = (spark.read.schema(header).options(header=True, sep=sep, encoding=encoding, enforceSchema=False, **quoting)
          .csv(path))
    return df.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in columns.items()])


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) of every file under ``path``, lines numbered from 0, line ends removed."""
    # Export folders are not partitioned tables: take every file below ``path``.
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value"))
    lines = files.select("file", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("line_no", "line"))
    return lines.filter(F.length(F.col("line")) > 0)


def read_positional_series(spark: SparkSession, path: str, columns: dict[str, str], sep: str = ";",
                           skip_lines: int = 0, required: bool = False) -> DataFrame:
    """Hourly series files: (file, hour_idx, columns...), where hour_idx is the data line's position.

    ``skip_lines`` preamble lines come first, then a header line naming the
    columns, then one line per hour. Each file's header decides which cell holds
    which column; a column absent from a file is null there, or with ``required`` an error that names the file.
    """
    _check_types(columns)
    lines = _numbered_lines(spark, path).filter(F.col("line_no") >= skip_lines)
    cells = F.split(F.col("line"), sep)
    header_no = F.min("line_no").over(_by_file())
    marked = lines.withColumn("_header_no", header_no)
    headers = marked.filter(F.col("line_no") == F.col("_header_no")).select(
        "file", F.transform(cells, lambda c: F.trim(c)).alias("_header"))
    data = marked.filter(F.col("line_no") > F.col("_header_no")).join(headers, "file", "inner")
    hour = (F.col("line_no") - F.col("_header_no") - 1).cast("int")

    def place(name):
        found = F.array_position(F.col("_header"), F.lit(name)).cast("int") - 1
        missing = F.raise_error(F.concat(F.lit(f"column {name} is missing in "), F.col("file"))).cast("int")
        return F.when(found >= 0, found).otherwise(missing) if required else found

    values = [F.get(cells, place(c)).try_cast(t).alias(c) for c, t in columns.items()]
    return data.select("file", hour.alias("hour_idx"), *values)


def read_orientation_matrix(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """PV series per orientation: (file, hour_idx, ts, tilt, azimuth, value).

    The first line holds the tilt of every value column, the second its azimuth;
    each later line holds a timestamp and one value per column.
    """
    lines = _numbered_lines(spark, path)
    cells = F.split(F.col("line"), sep)
    first = F.min("line_no").over(_by_file())
    marked = lines.withColumn("_first", first)
    head = marked.groupBy("file").agg(
        F.first(F.when(F.col("line_no") == F.col("_first"), cells), ignorenulls=True).alias("_tilts"),
        F.first(F.when(F.col("line_no") == F.col("_first") + 1, cells), ignorenulls=True).alias("_azimuths"))
    data = marked.filter(F.col("line_no") > F.col("_first") + 1).join(head, "file", "inner")
    hour = (F.col("line_no") - F.col("_first") - 2).cast("int")
    values = data.select("file", hour.alias("hour_idx"), F.get(cells, 0).alias("ts_text"), "_tilts", "_azimuths",
                         F.posexplode(F.slice(cells, 2, 1 << 20)).alias("pos", "cell"))
    return values.select(
        "file", "hour_idx", F.trim("ts_text").try_cast("timestamp_ntz").alias("ts"),
        F.get("_tilts", F.col("pos") + 1).try_cast("double").cast("int").alias("tilt"),
        F.get("_azimuths", F.col("pos") + 1).try_cast("double").cast("int").alias("azimuth"),
        F.trim("cell").try_cast("double").alias("value"))


def _by_file() -> Window:
    return Window.partitionBy("file")
