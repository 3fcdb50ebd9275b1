"""Column types found from the values of each checkpoint folder.

Types are ordered from narrow to wide (whole number, long whole number, decimal
number, text), and a column needs the widest type that any of its values needs.
So one maximum per column is all that tasks have to pass on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchscope import columns as C
from matchscope.sources.delivery import clean_lines, file_headers
from matchscope.sources.tables import read_table, save_table

#: Narrow to wide; a column without values is text.
TYPES = ["int", "bigint", "double", "string"]
#: Folders written at a time; most are small.
PARALLEL_WRITES = 8
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def needed_type(v: Column) -> Column:
    """Place in ``TYPES`` (from 1) of the narrowest type that holds a text value; 0 for none."""
    return (
        F.when(v.isNull() | (v == ""), 0)
        .when(v.rlike(_WHOLE) & v.try_cast("int").isNotNull(), 1)
        .when(v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull(), 2)
        .when(v.rlike(_DECIMAL), 3)
        .otherwise(4)
    )


def folder_fields(lines: DataFrame) -> DataFrame:
    """Data lines as ``values``: the texts of the 111 raw columns, in standard order.

    A short line lacks its last fields and extra fields are ignored. Files
    without a header that names each raw column once are left out; of a file
    without data lines, one row with NULL ``values`` stays.
    """
    cleaned = clean_lines(lines)
    headers = file_headers(cleaned).where("header_ok").select("path", "perm")
    fields = F.split("text", ";", -1)
    values = F.transform("perm", lambda p: F.when(p <= F.size(fields), F.try_element_at(fields, p)))
    return cleaned.join(headers, "path").select(
        F.element_at(F.split("path", "/"), -2).alias("checkpoint"),
        F.when(F.col("line_no") > 0, values).alias("values"),
    )


def infer_types(fields: DataFrame) -> DataFrame:
    """Type of every raw column in every checkpoint folder, and whether all folders agree on it."""
    coded = fields.select("checkpoint", F.transform("values", needed_type).alias("codes"))
    widest = coded.groupBy("checkpoint").agg(*[F.max(F.col("codes")[i]).alias(c) for i, c in enumerate(C.RAW)])
    names = F.array(*[F.lit(t) for t in TYPES])
    rows = widest.select("checkpoint", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.nullif(F.col(c), F.lit(0)), F.lit(4)).alias("code"))
        for c in C.RAW
    ])))
    everywhere = Window.partitionBy("column")
    return rows.select(
        "checkpoint", "column", F.element_at(names, F.col("code")).alias("inferred_type"),
        (F.min("code").over(everywhere) == F.max("code").over(everywhere)).alias("agrees"),
    )


def store_inferred_folders(spark: SparkSession, lines: DataFrame, prefix: str) -> DataFrame:
    """Write each folder as a table ``<prefix>_<checkpoint>`` with its own types; returns the types.

    The lines are split once, into a table of texts by checkpoint, from which
    the types are found and the typed tables are written.
    """
    texts = save_table(folder_fields(lines), f"{prefix}_texts", "checkpoint")
    types = save_table(infer_types(read_table(spark, texts)), f"{prefix}_types")
    found: dict[str, dict[str, str]] = {}
    for row in read_table(spark, types).collect():
        found.setdefault(row["checkpoint"], {})[row["column"]] = row["inferred_type"]

    def store(checkpoint: str) -> None:
        rows = read_table(spark, texts).where((F.col("checkpoint") == checkpoint) & F.col("values").isNotNull())
        save_table(rows.select(*[
            F.nullif(F.col("values")[i], F.lit("")).cast(found[checkpoint][c]).alias(c) for i, c in enumerate(C.RAW)
        ]), f"{prefix}_{checkpoint}")

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        list(pool.map(store, found))
    return read_table(spark, types)


def _code_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL OR {v} = '' THEN 0 "
        f"WHEN regexp_matches({v}, '{_WHOLE}') AND TRY_CAST({v} AS INTEGER) IS NOT NULL THEN 1 "
        f"WHEN regexp_matches({v}, '{_WHOLE}') AND TRY_CAST({v} AS BIGINT) IS NOT NULL THEN 2 "
        f"WHEN regexp_matches({v}, '{_DECIMAL}') THEN 3 ELSE 4 END"
    )


_NAMES = "[" + ", ".join(f"'{c}'" for c in C.RAW) + "]"
INFERRED_TYPES_SQL = (
    "WITH b AS (SELECT path, line_no, regexp_replace(line, '^' || chr(65279), '') AS t FROM snapshot_csv), "
    "c AS (SELECT path, line_no, string_split(CASE WHEN suffix(t, chr(13)) THEN left(t, length(t) - 1) ELSE t END, ';') AS f "
    "FROM b WHERE t <> '' AND t <> chr(13)), "
    f"h AS (SELECT DISTINCT path, f AS names FROM c WHERE line_no = 0 AND len(f) = {len(C.RAW)} "
    f"AND len(list_distinct(f)) = {len(C.RAW)} AND len(list_filter(f, lambda x: NOT list_contains({_NAMES}, x))) = 0), "
    "v AS (SELECT string_split(path, '/')[-2] AS checkpoint, unnest(names) AS \"column\", "
    "unnest(list_transform(range(1, len(names) + 1), lambda i: CASE WHEN line_no > 0 THEN f[i] END)) AS v "
    "FROM c JOIN h USING (path)), "
    f"m AS (SELECT checkpoint, \"column\", max({_code_sql('v')}) AS code FROM v GROUP BY ALL), "
    "n AS (SELECT checkpoint, \"column\", CASE code WHEN 1 THEN 'int' WHEN 2 THEN 'bigint' WHEN 3 THEN 'double' "
    "ELSE 'string' END AS inferred_type FROM m) "
    "SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY \"column\") = 1 AS agrees FROM n"
)
