"""JSON documents as variant columns: validate, extract, flatten, profile, build.

Everything stays in the JVM: parsing, path extraction and flattening are
built-in variant expressions and generators (``posexplode`` over the array
or map view of a variant), so a scan of documents runs in whole-stage code
with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeops.functions.json import as_array, as_object, is_json_number, is_json_text, json_type_name
from lakeops.functions.json import parse_wrapped, sole_object, with_plain_numbers


def validate(raw: DataFrame, src: str = "src") -> DataFrame:
    """Adds ``doc`` (parsed variant or NULL) and ``status`` ('valid', 'invalid' or 'null').

    The text is parsed in a generator of one row, which the optimizer doesn't merge into later steps: however many
    fields they read, each text is parsed once for each of the two checks.
    """
    parsed = raw.select("*", F.explode(F.array(parse_wrapped(F.col(src)))).alias("_wrapped"))
    return parsed.withColumn("doc", sole_object(F.col(src), F.col("_wrapped"))).drop("_wrapped").withColumn(
        "status",
        F.when(F.col(src).isNull(), F.lit("null")).when(F.col("doc").isNotNull(), F.lit("valid")).otherwise(F.lit("invalid")),
    )


def valid_documents(raw: DataFrame, kind: str | None = None) -> DataFrame:
    """(doc_id, doc, types) for valid documents, optionally of one kind.

    ``types`` is the document with plain numbers, for reading the types of numbers as written.
    """
    rows = raw if kind is None else raw.where(F.col("doc_kind") == kind)
    return validate(rows).where(F.col("status") == "valid").select("doc_id", "doc", typed("src").alias("types"))


def typed(src: str):
    return F.try_parse_json(with_plain_numbers(F.col(src)))


def text_at(v, path: str):
    """Value at a JSON path as text (no JSON quotes); NULL when absent, JSON null or a wrong container."""
    return F.try_variant_get(v, path, "string")


def flatten_array(docs: DataFrame, path: str, pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per element of the array at ``path``; nothing for a missing, empty or non-array value."""
    return docs.select(
        "*", F.posexplode(F.try_variant_get(F.col("doc"), path, "array<variant>")).alias(pos, value)
    )


def flatten_object(docs: DataFrame, col: str = "doc", key: str = "key", value: str = "value") -> DataFrame:
    """One row per member of an object: (key, value) beside the parent columns."""
    return docs.select("*", F.explode(as_object(F.col(col))).alias(key, value))


def top_level_profile(docs: DataFrame) -> DataFrame:
    """Counts of (key, run-time type) over the top-level members of all documents."""
    members = flatten_object(docs.select("types"), "types")
    return members.groupBy(F.col("key").alias("path"), json_type_name(F.col("value")).alias("type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def nested_profile(docs: DataFrame) -> DataFrame:
    """Counts of (path, type) for every value below the top level; array positions become '[]'.

    Walks the documents one level per step: each step counts the current
    values by (path, type) and explodes objects and arrays into the next
    frontier, which is checkpointed (cutting lineage; its row count is
    observed in the same job). The loop ends when no container remains; its
    length is the depth of the deepest document, not the number of documents.
    """
    spark = docs.sparkSession
    frontier = flatten_object(docs.select("types"), "types").select(F.col("key").alias("path"), "value")
    counted = []
    level = 0
    while True:
        seen = Observation(f"json_level_{level}")
        frontier = frontier.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
        if int(seen.get["rows"]) == 0:
            break
        typed = frontier.withColumn("type", json_type_name(F.col("value")))
        counted.append(typed.groupBy("path", "type").agg(F.count(F.lit(1)).alias("n")))
        members = frontier.select("path", F.explode(as_object(F.col("value"))).alias("k", "v")).select(
            F.concat(F.col("path"), F.lit("."), F.col("k")).alias("path"), F.col("v").alias("value")
        )
        elements = frontier.select(
            F.concat(F.col("path"), F.lit("[]")).alias("path"), F.explode(as_array(F.col("value"))).alias("value")
        )
        frontier = members.unionByName(elements)
        level += 1
    if not counted:
        return spark.createDataFrame([], "path string, type string, n bigint")
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out.groupBy("path", "type").agg(F.sum("n").cast("bigint").alias("n"))


def spark_path(path_text) -> F.Column:
    """'a.b[0].c' (a path given as data) as a JSON path expression '$.a.b[0].c'."""
    return F.concat(F.lit("$."), path_text)


def values_at_paths(docs: DataFrame, paths: Sequence[str]) -> DataFrame:
    """One row per (document, path): the value there as text, compact JSON for containers."""
    per_path = docs.select("doc_id", "doc", F.explode(F.array(*[F.lit(p) for p in paths])).alias("path"))
    found = F.try_variant_get(F.col("doc"), spark_path(F.col("path")), "variant")
    return per_path.select(
        "doc_id",
        "path",
        F.when(found.isNull() | F.is_variant_null(found), F.lit(None).cast("string"))
        .when(is_json_text(found), F.try_variant_get(found, "$", "string"))
        .otherwise(F.to_json(found))
        .alias("value"),
    )


def number_or_null(v):
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "bigint"))
