"""Scans of the input tables.

Every reader declares the schema it expects and fails when the stored
columns disagree, rather than letting a renamed or retyped column flow into
the counts. Readers only project and rename; filters written later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.functions.values import canonical_set

TRANS_SCHEMA = StructType(
    [
        StructField("trans_id", LongType()),
        StructField("item_id", LongType()),
        StructField("store_id", IntegerType()),
        StructField("sold_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("item_id", LongType()),
        StructField("item_name", StringType()),
        StructField("dept", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

BUNDLES_SCHEMA = StructType(
    [
        StructField("bundle_id", LongType()),
        StructField("bundle_name", StringType()),
        StructField("items", ArrayType(LongType())),
    ]
)

RULE_REQUESTS_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("antecedent", ArrayType(LongType())),
        StructField("consequent", LongType()),
    ]
)

CARTS_SCHEMA = StructType(
    [
        StructField("cart_id", LongType()),
        StructField("item_id", LongType()),
        StructField("added_at", TimestampType()),
    ]
)

CHECKOUTS_SCHEMA = StructType(
    [
        StructField("cart_id", LongType()),
        StructField("closed_at", TimestampType()),
        StructField("outcome", StringType()),
        StructField("items", ArrayType(LongType())),
    ]
)

SCHEMAS = {
    "trans": TRANS_SCHEMA,
    "item_catalog": CATALOG_SCHEMA,
    "bundles": BUNDLES_SCHEMA,
    "rule_requests": RULE_REQUESTS_SCHEMA,
    "carts": CARTS_SCHEMA,
    "checkouts": CHECKOUTS_SCHEMA,
}


def _same_type(a: DataType, b: DataType) -> bool:
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)


def check_schema(df: DataFrame, expected: StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


#: Begins a source whose tables are known by name.
CATALOG = "catalog:"


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table, checked against its declared schema.

    A source is a folder of Parquet tables, ``{source_dir}/{name}.parquet``, or
    ``catalog:`` and a database whose table ``name`` is read. ``catalog:`` alone
    reads from the current database and the session's views.
    """
    if source_dir.startswith(CATALOG):
        df = spark.table(f"{source_dir.removeprefix(CATALOG)}.{name}".lstrip("."))
    else:
        df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    expected = SCHEMAS.get(name)
    return check_schema(df, expected, name) if expected is not None else df


def read_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five columns of the sales lines, schema-checked."""
    return load_table(spark, source_dir, "trans")


def read_transactions(
    source: DataFrame, trans_col: str = "trans_id", item_col: str = "item_id"
) -> DataFrame:
    """(trans_id, item_id) for every stored line: repeats and nulls are kept."""
    return source.select(
        F.col(trans_col).alias("trans_id"), F.col(item_col).alias("item_id")
    )


def current_catalog(catalog: DataFrame) -> DataFrame:
    """One row per item id from its latest version (greatest ``updated_at``).

    The latest row wins as a whole: a null name or department there stays
    null even when an older version had one. ``n_versions`` counts the
    distinct ``updated_at`` values. Rows equal in id and ``updated_at`` are
    copies, so ``max_by`` has no ties to break.
    """
    latest = F.max_by(F.struct("item_name", "dept"), "updated_at")
    return (
        catalog.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            latest.alias("_latest"),
            F.max("updated_at").alias("updated_at"),
            F.count_distinct("updated_at").alias("n_versions"),
        )
        .select(
            "item_id",
            F.col("_latest.item_name").alias("item_name"),
            F.col("_latest.dept").alias("dept"),
            "updated_at",
            "n_versions",
        )
    )


def read_items(
    catalog: DataFrame,
    id_col: str = "item_id",
    name_col: str = "item_name",
    time_col: str = "updated_at",
) -> DataFrame:
    """(item_id, item_name), one row per id, name from the latest version as stored.

    Column names of the source can be given; a catalog without a version
    time keeps the least name per id, so a name lookup never multiplies rows.
    """
    if time_col not in catalog.columns:
        return (
            catalog.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("item_id"))
            .agg(F.min(name_col).alias("item_name"))
        )
    renamed = catalog.select(
        F.col(id_col).alias("item_id"),
        F.col(name_col).alias("item_name"),
        (F.col("dept") if "dept" in catalog.columns else F.lit(None).cast("string")).alias("dept"),
        F.col(time_col).alias("updated_at"),
    )
    return current_catalog(renamed).select("item_id", "item_name")


def item_names(catalog: DataFrame) -> DataFrame:
    """(item_id, item_name) used for display; alias of :func:`read_items`."""
    return read_items(catalog)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Bundles with their member lists in canonical set form.

    ``items`` drops nulls and repeats and sorts numerically (a null list
    gives ``[]``); ``n_raw`` is the stored length counting nulls and repeats.
    """
    members = F.coalesce(canonical_set("items"), F.array().cast("array<bigint>"))
    return bundles.select(
        "bundle_id",
        "bundle_name",
        members.alias("items"),
        F.size(members).cast("long").alias("set_size"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_raw"),
    )


def read_rule_requests(requests: DataFrame) -> DataFrame:
    """Rule requests with a canonical antecedent and a well-formedness flag.

    A request is valid when its antecedent is non-empty and its consequent is
    present and not part of the antecedent. Unknown ids do not invalidate it.
    """
    antecedent = F.coalesce(canonical_set("antecedent"), F.array().cast("array<bigint>"))
    valid = (
        (F.size(antecedent) > 0)
        & F.col("consequent").isNotNull()
        & ~F.coalesce(F.array_contains(antecedent, F.col("consequent")), F.lit(False))
    )
    return requests.select(
        "rule_id",
        antecedent.alias("antecedent"),
        "consequent",
        valid.alias("is_valid"),
    )


def read_carts(carts: DataFrame) -> DataFrame:
    """(cart_id, item_id, added_at) rows of open carts."""
    return carts.select("cart_id", "item_id", "added_at")
