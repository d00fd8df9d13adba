"""Report-level column operators: flattening, trace grading, inspection.

A report carries ``package`` (a struct of Ecosystem, Name, Version) and
``analysis``: phases by name, each with a Status and four event lists.  Sandbox
result files give ``analysis`` as a map (third phases survive); the warehouse
export gives a struct of ``import`` and ``install``.  Both are handled through
``phase_field``.

Event lists hold thousands of items per report.  Everything here counts them
with ``size`` and never explodes them, except ``explode_events`` whose job is
exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PHASES = ("import", "install")
FEATURES = ("Files", "Sockets", "Commands", "DNS")
FEATURE_COLUMNS = tuple(f"{p}_{f}" for p in PHASES for f in FEATURES)

# Score weights: a completed trace beats a partial one, which beats any
# number of populated lists; populated lists beat a newer file time.
COMPLETED_WEIGHT = 10 ** 15
PARTIAL_WEIGHT = 5 * 10 ** 14
POPULATED_WEIGHT = 10 ** 12


def phase(analysis: Column, dtype: T.DataType, name: str) -> Column:
    """The phase struct ``name`` of an analysis map or struct (null if absent)."""
    if isinstance(dtype, T.MapType):
        return F.try_element_at(analysis, F.lit(name))
    if isinstance(dtype, T.StructType):
        if name in dtype.fieldNames():
            return analysis.getField(name)
        return F.lit(None)
    raise TypeError(f"analysis must be a map or struct, got {dtype.simpleString()}")


def analysis_type(df: DataFrame, column: str = "analysis") -> T.DataType:
    return df.schema[column].dataType


def feature_columns(df: DataFrame, analysis_col: str = "analysis") -> dict[str, Column]:
    """The eight ``<phase>_<feature>`` lists as given; null when absent."""
    dtype = analysis_type(df, analysis_col)
    out = {}
    for p in PHASES:
        ph = phase(F.col(analysis_col), dtype, p)
        for f in FEATURES:
            out[f"{p}_{f}"] = ph.getField(f)
    return out


def package_columns(package_col: str = "package", null_as_empty: bool = True) -> dict[str, Column]:
    cols = {}
    for field in ("Ecosystem", "Name", "Version"):
        c = F.col(package_col).getField(field)
        cols[field] = F.coalesce(c, F.lit("")) if null_as_empty else c
    return cols


def flatten_reports(reports: DataFrame, id_col: str = "report_id") -> DataFrame:
    """One row per report with a package: its raw package fields ('' for null)
    and the eight import/install event lists, other phases ignored."""
    return (reports.filter(F.col("package").isNotNull())
            .select(F.col(id_col), *[c.alias(n) for n, c in package_columns().items()],
                    *[c.alias(n) for n, c in feature_columns(reports).items()]))


def _status(ph: Column) -> Column:
    s = ph.getField("Status")
    return F.when(ph.isNull() | s.isNull() | (s == ""), F.lit("missing")).otherwise(s)


def quality_columns(df: DataFrame, analysis_col: str = "analysis", mtime_col: str | None = "mtime") -> dict[str, Column]:
    """``Analysis_Status``, ``populated``, ``Trace_Valid`` and (with a file
    time) ``score`` of each report.

    Status: ``missing`` without an analysis; otherwise the import and install
    statuses (absent or blank as ``missing``): both ``completed`` gives
    ``completed``, one gives ``partial_completed``, else any ``error_analysis``
    gives ``error_analysis``, else the two joined by ``+``.
    """
    dtype = analysis_type(df, analysis_col)
    a = F.col(analysis_col)
    imp, ins = phase(a, dtype, "import"), phase(a, dtype, "install")
    si, sn = _status(imp), _status(ins)
    status = (F.when(a.isNull(), F.lit("missing"))
              .when((si == "completed") & (sn == "completed"), F.lit("completed"))
              .when((si == "completed") | (sn == "completed"), F.lit("partial_completed"))
              .when((si == "error_analysis") | (sn == "error_analysis"), F.lit("error_analysis"))
              .otherwise(F.concat_ws("+", si, sn)))
    populated = sum(
        (F.coalesce(F.size(ph.getField(f)), F.lit(0)) > 0).cast("int")
        for ph in (imp, ins) for f in FEATURES
    )
    populated = F.when(a.isNull(), F.lit(0)).otherwise(populated).cast("int")
    out = {"Analysis_Status": status, "populated": populated, "Trace_Valid": populated > 0}
    if mtime_col:
        out["score"] = score_column(status, populated, F.col(mtime_col))
    return out


def score_column(status: Column, populated: Column, mtime: Column) -> Column:
    return (F.when(status == "completed", F.lit(COMPLETED_WEIGHT)).otherwise(F.lit(0))
            + F.when(status == "partial_completed", F.lit(PARTIAL_WEIGHT)).otherwise(F.lit(0))
            + populated.cast("bigint") * F.lit(POPULATED_WEIGHT)
            + mtime.cast("bigint")).cast("bigint")


def trace_quality(reports: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Status, populated-list count, validity and ranking score per report."""
    q = quality_columns(reports)
    return (reports.filter(F.col("package").isNotNull())
            .select(F.col(id_col), q["Analysis_Status"].alias("Analysis_Status"),
                    q["populated"].alias("populated"), q["Trace_Valid"].alias("Trace_Valid"),
                    q["score"].alias("score")))


def inspect_reports(reports: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Package, a map of every phase to its Status, and the install phase's
    DNS, Sockets and Commands lists."""
    a = F.col("analysis")
    ins = phase(a, analysis_type(reports), "install")
    return (reports.filter(F.col("package").isNotNull())
            .select(F.col(id_col), *[c.alias(n) for n, c in package_columns(null_as_empty=False).items()],
                    F.transform_values(a, lambda k, v: v.getField("Status")).alias("statuses"),
                    ins.getField("DNS").alias("install_DNS"),
                    ins.getField("Sockets").alias("install_Sockets"),
                    ins.getField("Commands").alias("install_Commands")))


def explode_events(dataset: DataFrame) -> DataFrame:
    """One row per event record of a dataset with the eight list columns.

    Each list is exploded with its 0-based position; null and empty lists give
    no rows.  ``inline`` over an array of (phase, type, list) structs keeps it
    to one generator per row, so the wide row is read once.
    """
    lists = F.array(*[
        F.struct(F.lit(p).alias("phase"), F.lit(f).alias("event_type"),
                 F.coalesce(F.col(f"{p}_{f}"), F.array().cast("array<string>")).alias("items"))
        for p in PHASES for f in FEATURES
    ])
    per_list = dataset.select("Ecosystem", "Name", "Version", "Label", F.inline(lists))
    return per_list.select("Ecosystem", "Name", "Version", "Label", "phase", "event_type",
                           F.posexplode("items").alias("position", "payload"))
