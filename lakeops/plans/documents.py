"""Jobs over raw JSON documents (car sales and film catalogs) and built documents.

``json_documents`` holds raw text; the jobs validate it strictly, keep the
valid records as variants and read typed fields, flattened arrays and object
members out of them. Film catalogs are keyed by title and their member
fields drift in spelling, so the jobs read each spelling case-sensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.json import is_json_number, is_json_text, json_type_name
from lakeops.operators.documents import (
    flatten_array,
    flatten_object,
    nested_profile,
    text_at,
    top_level_profile,
    typed,
    valid_documents,
    validate,
    values_at_paths,
)
from lakeops.session import new_work_dir
from lakeops.sources.tables import read_table

DEFAULT_PATHS = ("salesperson.name", "vehicle[0].price", "customer[2].phone", "vehicle[1].extras[0]")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "json_documents")


def _docs(spark: SparkSession, root: str, kind: str, parsed: str | None) -> DataFrame:
    """(doc_id, doc, types) of valid documents of one kind.

    With ``parsed`` (the document table written by ``json_documents_ingest``)
    the already-parsed variants are read, so raw text is parsed once per load
    rather than once per report; otherwise the raw table is validated here.
    """
    if parsed is not None:
        return spark.read.parquet(parsed).where(F.col("doc_kind") == kind).select("doc_id", "doc", "types")
    return valid_documents(_raw(spark, root), kind)


def as_text(v) -> F.Column:
    """A JSON value as text: strings without quotes, other values as compact JSON, JSON null as NULL."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(is_json_text(v), F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def whole_number(path: str) -> F.Column:
    """A JSON integer, or text spelling one (optional sign, digits only), as bigint; NULL for all else, 5.0 included."""
    value, written = (F.try_variant_get(F.col(c), path, "variant") for c in ("doc", "types"))
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(is_json_text(value) & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
        .when(json_type_name(written) == "INTEGER", F.try_variant_get(value, "$", "bigint"))
    )


def _member(key: str) -> str:
    return '$["' + key.replace("\\", "\\\\").replace('"', '\\"') + '"]'


# --- operators -------------------------------------------------------------


def ingest(raw: DataFrame, out_root: str) -> DataFrame:
    """Write valid rows as parsed documents and the rest, unchanged, to a quarantine table.

    Returns (doc_id, doc_kind, status) read back from the two tables.
    """
    checked = validate(raw)
    docs_path, quarantine_path = f"{out_root}/documents", f"{out_root}/quarantine"
    checked.where(F.col("status") == "valid").select("doc_id", "doc_kind", "source_file", "loaded_at", "doc", typed("src").alias("types")).write.parquet(
        docs_path
    )
    checked.where(F.col("status") != "valid").select(*raw.columns).write.parquet(quarantine_path)
    spark = raw.sparkSession
    valid = spark.read.parquet(docs_path).select("doc_id", "doc_kind", F.lit("valid").alias("status"))
    rest = spark.read.parquet(quarantine_path).select(
        "doc_id", "doc_kind", F.when(F.col("src").isNull(), "null").otherwise("invalid").alias("status")
    )
    return valid.unionByName(rest)


def sale_fields(docs: DataFrame) -> DataFrame:
    date_text = text_at(F.col("doc"), "$.date")
    return docs.select(
        "doc_id",
        F.coalesce(F.try_to_date(date_text, "yyyy-MM-dd"), F.try_to_date(date_text, "M/d/yyyy")).alias(
            "sale_date"
        ),
        text_at(F.col("doc"), "$.dealership").alias("dealership"),
        text_at(F.col("doc"), "$.salesperson.id").alias("salesperson_id"),
        text_at(F.col("doc"), "$.salesperson.name").alias("salesperson_name"),
        text_at(F.col("doc"), "$.vehicle[0].make").alias("first_make"),
        whole_number("$.vehicle[0].price").alias("first_price"),
        F.array_size(F.try_variant_get(F.col("doc"), "$.vehicle", "array<variant>")).alias("vehicle_count"),
    )


def sale_customers(docs: DataFrame) -> DataFrame:
    rows = flatten_array(docs, "$.customer", "pos", "c")
    return rows.select(
        "doc_id",
        "pos",
        text_at(F.col("c"), "$.name").alias("name"),
        text_at(F.col("c"), "$.phone").alias("phone"),
        text_at(F.col("c"), "$.address").alias("address"),
    )


def sale_extras(docs: DataFrame) -> DataFrame:
    vehicles = flatten_array(docs, "$.vehicle", "vehicle_pos", "vehicle")
    extras = vehicles.select(
        "doc_id",
        "vehicle_pos",
        "vehicle",
        F.posexplode(F.try_variant_get(F.col("vehicle"), "$.extras", "array<variant>")).alias("extra_pos", "extra"),
    )
    return extras.select(
        "doc_id",
        "vehicle_pos",
        "extra_pos",
        text_at(F.col("vehicle"), "$.make").alias("make"),
        text_at(F.col("vehicle"), "$.model").alias("model"),
        as_text(F.col("extra")).alias("extra"),
    )


def film_members(docs: DataFrame) -> DataFrame:
    members = flatten_object(docs, "doc", "title", "film")
    upper_score = F.try_variant_get(F.col("film"), _member("Tomato Score"), "variant")
    lower_score = F.try_variant_get(F.col("film"), _member("tomatoscore"), "variant")
    return members.select(
        "doc_id",
        "title",
        text_at(F.col("film"), _member("Genre")).alias("genre"),
        text_at(F.col("film"), _member("Rating")).alias("rating_upper"),
        text_at(F.col("film"), _member("rating")).alias("rating_lower"),
        F.coalesce(
            F.when(is_json_number(upper_score), F.try_variant_get(upper_score, "$", "bigint")),
            F.when(is_json_number(lower_score), F.try_variant_get(lower_score, "$", "bigint")),
        ).alias("tomato_score"),
    )


def films_where(docs: DataFrame, key: str, value: str) -> DataFrame:
    members = flatten_object(docs, "doc", "title", "film")
    attr = F.try_variant_get(F.col("film"), _member(key), "variant")
    return members.where(is_json_text(attr) & (F.try_variant_get(attr, "$", "string") == value)).select(
        "doc_id", "title"
    )


def employee_documents(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """One JSON document per employee with orders: {employee, orders: [{order, date, total}, ...]}.

    Orders are collected per employee key before the join (partial
    aggregation map-side); the join then pairs one array with one name.
    """
    per_employee = (
        orders.where(F.col("k_employee_dlhk").isNotNull())
        .groupBy("k_employee_dlhk")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("k_order_dlhk").alias("order"),
                        F.date_format("a_delivery_date", "yyyy-MM-dd").alias("date"),
                        F.col("m_order_total").alias("total"),
                    )
                )
            ).alias("orders")
        )
    )
    named = per_employee.join(employees.select("k_employee_dlhk", "a_employee_name"), "k_employee_dlhk")
    return named.select(
        "k_employee_dlhk",
        F.to_variant_object(F.struct(F.col("a_employee_name").alias("employee"), F.col("orders"))).alias("document"),
    )


def repeated_documents(raw: DataFrame) -> DataFrame:
    """Documents whose exact text was loaded before under another id, with the first copy and the copy count.

    Copies are matched by a SHA-256 fingerprint of the text, so the shuffles
    carry 32 bytes per document instead of documents of many kilobytes. The
    first copy is the earliest loaded (ties by id); one aggregation per
    fingerprint finds it and combines map-side, and the documents are joined
    back to their one fingerprint row, so a text loaded very often costs no
    more than its rows.
    """
    fingerprinted = raw.where(F.col("src").isNotNull()).select(
        "doc_id", "doc_kind", "source_file", "loaded_at", F.sha2(F.col("src"), 256).alias("_text")
    )
    firsts = fingerprinted.groupBy("_text").agg(
        F.min(F.struct("loaded_at", "doc_id"))["doc_id"].alias("first_doc_id"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)
    return (
        fingerprinted.join(firsts, "_text")
        .where(F.col("doc_id") != F.col("first_doc_id"))
        .select("doc_id", "doc_kind", "source_file", "loaded_at", "first_doc_id", "copies")
    )


# --- jobs ------------------------------------------------------------------


def json_documents_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate raw JSON: valid rows to a document table, the rest to quarantine."""
    return ingest(_raw(spark, root), out_root or new_work_dir(spark, "json-ingest"))


def car_sale_fields(spark: SparkSession, root: str, parsed: str | None = None) -> DataFrame:
    """Typed scalar fields of each valid car-sale document."""
    return sale_fields(_docs(spark, root, "car_sale", parsed))


def car_sale_customers(spark: SparkSession, root: str, parsed: str | None = None) -> DataFrame:
    """One row per customer listed in a car-sale document."""
    return sale_customers(_docs(spark, root, "car_sale", parsed))


def car_sale_extras(spark: SparkSession, root: str, parsed: str | None = None) -> DataFrame:
    """One row per extra of each vehicle of each car-sale document."""
    return sale_extras(_docs(spark, root, "car_sale", parsed))


def film_catalog_flatten(spark: SparkSession, root: str, parsed: str | None = None) -> DataFrame:
    """One row per title of each film-catalog document, drifting key spellings read separately."""
    return film_members(_docs(spark, root, "film_catalog", parsed))


def film_rating_filter(
    spark: SparkSession, root: str, key: str = "Rating", value: str = "R", parsed: str | None = None
) -> DataFrame:
    """Titles whose attribute ``key`` (exact spelling) holds the text ``value``."""
    return films_where(_docs(spark, root, "film_catalog", parsed), key, value)


def json_key_profile(spark: SparkSession, root: str, doc_kind: str = "car_sale", parsed: str | None = None) -> DataFrame:
    """Schema-drift profile: top-level keys and their JSON types with counts."""
    return top_level_profile(_docs(spark, root, doc_kind, parsed))


def json_key_profile_recursive(
    spark: SparkSession, root: str, doc_kind: str = "car_sale", parsed: str | None = None
) -> DataFrame:
    """Schema-drift profile over every nested path, array positions collapsed."""
    return nested_profile(_docs(spark, root, doc_kind, parsed))


def car_sale_path_lookup(
    spark: SparkSession, root: str, paths: Sequence[str] = DEFAULT_PATHS, parsed: str | None = None
) -> DataFrame:
    """Values at paths given as data, one row per (document, path)."""
    return values_at_paths(_docs(spark, root, "car_sale", parsed), paths)


def employee_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per employee with its orders nested."""
    return employee_documents(read_table(spark, root, "employees"), read_table(spark, root, "delivery_orders"))


def json_document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ingest QA: documents loaded again under a new id (the same text in another or the same staged file)."""
    return repeated_documents(_raw(spark, root))


# --- reference SQL (DuckDB) for the default parameters ------------------------

JSON_DOCUMENT_DUPLICATES_SQL = """
WITH firsts AS (
  SELECT src, first(doc_id ORDER BY loaded_at, doc_id) AS first_doc_id, COUNT(*) AS copies
  FROM json_documents WHERE src IS NOT NULL GROUP BY src HAVING COUNT(*) > 1)
SELECT d.doc_id, d.doc_kind, d.source_file, d.loaded_at, f.first_doc_id, f.copies
FROM json_documents d JOIN firsts f ON d.src = f.src
WHERE d.doc_id <> f.first_doc_id
"""
