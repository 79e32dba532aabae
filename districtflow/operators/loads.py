"""Simulated building load files: current versions, sidecars and file checks.

A load file is identified by (site, folder, building); its rows carry the hour of
the year in ``row_pos``. Files may be delivered several times: the rows of the
latest ``delivered_at`` are the valid version, identical repeated rows count once.

Every per-file computation here is a window or aggregate partitioned by the file
key, so a file's rows (at most a few deliveries of ~8760 rows) form one bounded
group; the single shuffle on the file key is reused by all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

FILE_KEY = ["site", "folder", "building"]
MEASURES = ["plug_loads", "emob", "space_heat", "dhw", "space_cool", "process_cool"]
HOURS_PER_YEAR = 8760
RESIDENTIAL = "residential"
#: Load rows that one task is given to sort, so that its memory stays the same however many files there are.
ROWS_PER_TASK = 100_000


def _file_window() -> Window:
    return Window.partitionBy(*FILE_KEY)


def _one_zero(rows: DataFrame) -> DataFrame:
    """-0.0 becomes 0.0, so that rows which are equal also look the same."""
    return rows.withColumns({name: F.col(name) + F.lit(0.0) for name, kind in rows.dtypes if kind == "double"})


def _latest_first(rows: DataFrame, key: list[str]) -> tuple[Window, Column]:
    """A file's rows by delivery, the latest first, with repeats side by side; and all of a row but its file."""
    content = [c for c in rows.columns if c not in (*key, "delivered_at")]
    return Window.partitionBy(*key).orderBy(F.desc("delivered_at"), *content), F.struct("delivered_at", *content)


def current_versions(loads: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, identical repeats once; all columns unchanged.

    A file is sorted once, so that repeats follow each other and no table of all rows is kept in memory.
    """
    loads = _one_zero(loads)
    in_order, row = _latest_first(loads, FILE_KEY)
    return (loads.withColumns({"_latest": F.first("delivered_at").over(in_order), "_repeat": row.eqNullSafe(F.lag(row).over(in_order))})
            .filter((F.col("delivered_at") == F.col("_latest")) & ~F.col("_repeat"))
            .drop("_latest", "_repeat"))


def with_delivery_count(loads: DataFrame) -> DataFrame:
    """Adds ``n_deliveries``: distinct ``delivered_at`` values of the row's file."""
    return loads.withColumn("n_deliveries", F.size(F.collect_set("delivered_at").over(_file_window())))


def sidecar_info(sidecars: DataFrame) -> DataFrame:
    """Per sidecar: parse_ok, building_type (raw text of ``buildingType``) and is_residential.

    A sidecar parses when its text is one strict JSON object with nothing after it.
    ``building_type`` is null when the field is absent or null or the document does
    not parse. Only the exact value 'residential' counts as residential.
    """
    text = F.col("sidecar_json")
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # Read as the only element of a list, so that text after the object is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    parse_ok = F.coalesce(trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}")) & listed.isNotNull()
                          & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False))
    building_type = F.when(parse_ok, F.get_json_object(text, "$.buildingType"))
    return (sidecars
            .select(*FILE_KEY, parse_ok.alias("parse_ok"), building_type.alias("building_type"))
            .withColumn("is_residential",
                        F.coalesce(F.col("building_type") == F.lit(RESIDENTIAL), F.lit(False))))


def folder_parts(folder: Column) -> dict[str, Column]:
    """horizon, climate, topology and scenario of a folder ``{horizon}_{climate}_{topology}``.

    The climate is two tokens (such as ``mean_rcp85``); the topology is every token
    after them, so ``low_temp_central`` stays whole.
    """
    first, second, third = (F.substring_index(folder, "_", n) for n in (1, 2, 3))

    def after(head: Column, text: Column) -> Column:
        return F.substring(text, F.length(head) + 2, F.length(text))

    scenario = F.when(second != folder, third)
    return {"horizon": first, "climate": after(first, scenario), "topology": F.when(third != folder, after(third, folder)), "scenario": scenario}


def _n_tasks(rows: DataFrame) -> int:
    """Tasks over which ``rows`` are spread; Parquet files are counted from their footers."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def counted_rows(loads: DataFrame, sidecars: DataFrame, require_complete: bool = True, together: tuple[str, ...] = ("site", "scenario")) -> DataFrame:
    """Current rows of files that have a sidecar, hours 0-8759, with scenario keys and class.

    With ``require_complete`` only files whose current version holds every hour
    0-8759 are kept. Output: site, folder, building, scenario, horizon, topology,
    hour_idx, residential flag ``is_residential`` and the six measures.

    Rows that agree in ``together`` lie in one task. Hours that are summed over buildings need those of a site's
    scenario; what is summed per file first needs no more than ``FILE_KEY``, whose groups do not grow with the site.
    """
    # The sidecar is one more row of its file. Whatever is grouped by ``together`` later on finds its rows in place, so the
    # hours are moved this once.
    key = ["site", "scenario", "folder", "building"]
    parts = folder_parts(F.col("folder"))
    info = sidecar_info(sidecars).select(*FILE_KEY, "is_residential")
    rows = (_one_zero(loads).select(*FILE_KEY, "delivered_at", "row_pos", *MEASURES).unionByName(info, allowMissingColumns=True)
            .withColumn("scenario", parts["scenario"]).repartition(_n_tasks(loads), *together))
    # The sidecar comes first, then the latest delivery by hour. Rows of one delivery and hour are copies.
    row_by_row = Window.partitionBy(*key).orderBy(F.desc_nulls_first("delivered_at"), "row_pos")
    so_far = row_by_row.rowsBetween(Window.unboundedPreceding, 0)
    current = rows.withColumns({
        "_latest": F.first("delivered_at", ignorenulls=True).over(so_far), "_before": F.lag("row_pos").over(row_by_row),
        "is_residential": F.first("is_residential").over(so_far)}).filter(
            (F.col("delivered_at") == F.col("_latest")) & ~F.col("row_pos").eqNullSafe(F.col("_before"))
            & F.col("row_pos").between(0, HOURS_PER_YEAR - 1) & F.col("is_residential").isNotNull())
    if require_complete:
        # Row positions are unique within one delivery, so counting rows counts hours.
        current = current.withColumn("_n_hours", F.count("*").over(Window.partitionBy(*key))).filter(F.col("_n_hours") == HOURS_PER_YEAR)
    return current.select(*FILE_KEY, "scenario", parts["horizon"].alias("horizon"), parts["topology"].alias("topology"),
                          F.col("row_pos").alias("hour_idx"), "is_residential", *MEASURES)


def load_file_checks(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Validation report per load file (current version) with a pass flag."""
    versions = with_delivery_count(loads)
    current = current_versions(versions)
    pos = F.col("row_pos")
    n_null = sum((F.col(m).isNull().cast("long") for m in MEASURES), F.lit(0).cast("long"))
    n_negative = sum((F.coalesce((F.col(m) < 0).cast("long"), F.lit(0).cast("long")) for m in MEASURES),
                     F.lit(0).cast("long"))
    stats = current.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pos.between(0, HOURS_PER_YEAR - 1)).alias("n_hours"),  # row positions are unique within one delivery
        F.count_if((pos > HOURS_PER_YEAR - 1) | (pos < 0)).alias("n_beyond"),
        F.sum(n_null).alias("n_null"),
        F.sum(n_negative).alias("n_negative"),
        F.max("n_deliveries").cast("long").alias("n_deliveries"))
    marks = sidecars.select(*FILE_KEY).distinct().withColumn("has_sidecar", F.lit(True))
    report = (stats.join(marks, FILE_KEY, "left")
              .withColumn("has_sidecar", F.coalesce("has_sidecar", F.lit(False))))
    ok = (F.col("n_hours") == HOURS_PER_YEAR) & (F.col("n_beyond") == 0) & F.col("has_sidecar")
    return report.select(*FILE_KEY, "n_rows", "n_hours", "n_beyond", "n_null", "n_negative",
                         "n_deliveries", "has_sidecar", ok.alias("ok"))


def delivery_history(loads: DataFrame) -> DataFrame:
    """Every delivery of each load file, with the rows that it added, removed and changed against the one before.

    Repeated rows of a delivery count once. Nulls are equal to each other, and so are NaNs.
    """
    by_time = _file_window().orderBy("delivered_at")
    by_row = Window.partitionBy(*FILE_KEY, "row_pos").orderBy("delivery_no")
    # Rows move once, to the others of their file; repeats are found there.
    rows = loads.select(*FILE_KEY, "delivered_at", "row_pos", F.struct(*MEASURES).alias("measures")).repartition(*FILE_KEY).distinct().withColumn(
        "delivery_no", F.dense_rank().over(by_time))
    compared = rows.withColumn("before", F.lag(F.struct("delivery_no", "measures")).over(by_row))
    known = F.coalesce(F.col("before.delivery_no") == F.col("delivery_no") - 1, F.lit(False))
    counts = compared.groupBy(*FILE_KEY, "delivered_at", "delivery_no").agg(
        F.count("*").alias("n_rows"), F.count_if(~known).alias("n_added"),
        F.count_if(known & ~F.col("measures").eqNullSafe(F.col("before.measures"))).alias("n_changed"))
    n_before = F.lag("n_rows", 1, 0).over(by_time)
    return counts.select(*FILE_KEY, "delivered_at", "delivery_no", "n_rows", "n_added",
                         (n_before - F.col("n_rows") + F.col("n_added")).alias("n_removed"), "n_changed")


def load_quarantine(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Current rows of every load file that fails its checks, unchanged, with the reasons."""
    failed = load_file_checks(loads, sidecars).filter(~F.col("ok"))
    reasons = F.concat_ws(",", F.when(~F.col("has_sidecar"), F.lit("missing_sidecar")),
                          F.when(F.col("n_hours") < HOURS_PER_YEAR, F.lit("missing_hours")),
                          F.when(F.col("n_beyond") > 0, F.lit("extra_rows")))
    return current_versions(loads).join(failed.select(*FILE_KEY, reasons.alias("reasons")), FILE_KEY, "inner")


def sidecar_pairing(loads: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Every file key found in loads or sidecars, where it occurs and what its sidecar says."""
    load_files = loads.select(*FILE_KEY).distinct().withColumn("has_loads", F.lit(True))
    side = sidecar_info(sidecars).withColumn("has_sidecar", F.lit(True))
    both = load_files.join(side, FILE_KEY, "full_outer")
    has_loads = F.coalesce("has_loads", F.lit(False))
    has_sidecar = F.coalesce("has_sidecar", F.lit(False))
    return both.select(
        *FILE_KEY, has_loads.alias("has_loads"), has_sidecar.alias("has_sidecar"),
        "parse_ok", "building_type",
        F.coalesce("is_residential", F.lit(False)).alias("is_residential"),
        (has_loads != has_sidecar).alias("orphan"))


def scenario_keys(loads: DataFrame) -> DataFrame:
    """horizon, climate, topology, scenario and year of every distinct load folder."""
    from districtflow.functions.columns import horizon_year

    folders = loads.select("folder").distinct()
    parts = folder_parts(F.col("folder"))
    return folders.select(
        "folder", parts["horizon"].alias("horizon"), parts["climate"].alias("climate"),
        parts["topology"].alias("topology"), parts["scenario"].alias("scenario"),
        horizon_year(parts["horizon"]).cast("int").alias("year"))


def match_building_cluster(loads: DataFrame, stock: DataFrame) -> DataFrame:
    """Cluster of each load file: the longest stock cluster name of its site that begins the building name.

    Runs on distinct names only, never on hourly rows. Each building name is
    expanded into its prefixes, which are equi-joined to the cluster names of the
    same site, so no file is paired with clusters that cannot match.
    """
    files = loads.select(*FILE_KEY).distinct()
    clusters = stock.select("site", "cluster").distinct()
    name = F.col("building")
    prefixes = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.substring(name, 1, i))
    candidates = files.withColumn("cluster", F.explode(prefixes))
    pairs = candidates.join(clusters, ["site", "cluster"], "inner")
    best = pairs.groupBy(*FILE_KEY).agg(
        F.max_by("cluster", F.length("cluster")).alias("cluster"))
    rest = F.substring(F.col("building"), F.length("cluster") + 1, 1 << 20)
    return best.select(*FILE_KEY, "cluster", rest.startswith("_new").alias("is_new"))
