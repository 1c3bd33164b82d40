"""Move the receipts of reassigned orders into the current customer's folder.

The move plan is committed before any file is moved, and the updated registry after the last move.
An interrupted run leaves each file at either its source or target path, and the next run resumes
the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    md5,
    nvl2,
    substring_index,
    when,
)

from ledgerloom.functions.receipts import get_relative_path, receipt_folder
from ledgerloom.operators.skew import HotKeys, salted_join
from ledgerloom.plans.collector import REGISTRY
from ledgerloom.schemas import CUSTOMER_KEY, ORDER_KEY, STRING, build_schema
from ledgerloom.sources.files import move_files, read_files
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.store import Store, Table

MOVES = Table(
    "moves",
    build_schema(
        receipt_path=STRING,
        partner_order_id=STRING,
        customer_code=STRING,
        target_path=STRING,
        action=STRING,
        file_md5=STRING,
    ),
)

_UNDER_WAY = "refiling"


def refile_receipts(
    spark: SparkSession,
    ledger: DataFrame,
    receipts_location: Location,
    base_folder: Location,
    registered_base: str | None = None,
) -> DataFrame:
    """Move misplaced receipts, update the registry, and return the outcome for each misplaced path.

    ``action`` is ``missing``, ``unreadable``, ``blocked`` or ``moved``. A move is blocked if its
    target exists, is registered, or is shared with a readable source path that sorts first. Files
    are never overwritten or moved outside ``base_folder``. Set ``registered_base`` if the registry
    uses a different path for that folder. Run only while the collector is stopped.
    """
    folder = Folder.at(spark, base_folder)
    version = Store(spark, receipts_location).latest()
    base_path = registered_base or str(folder)
    if not version.progress.get(_UNDER_WAY):
        plan = _plan_moves(version.read(REGISTRY), ledger, folder, base_path)
        version = version.commit(replace={MOVES: plan}, progress={_UNDER_WAY: True})

    moves = version.read(MOVES).filter("action = 'moved'")
    relative_paths = [
        get_relative_path(col(path_col), base_path)
        for path_col in ("receipt_path", "target_path")
    ]
    move_results = move_files(
        moves.select(relative_paths).toDF("name", "new_name"), folder
    )
    if error := move_results.agg(F.max("move_error")).first()[0]:
        raise OSError(
            f"not every receipt could be moved; the next run carries on: {error}"
        )

    updated_registry = _apply_moves_to_registry(version.read(REGISTRY), moves)
    return version.commit(
        replace={REGISTRY: updated_registry}, progress={_UNDER_WAY: False}
    ).read(MOVES)


def _plan_moves(
    registry: DataFrame, ledger: DataFrame, folder: Folder, base_path: str
) -> DataFrame:
    def with_file_contents(df: DataFrame, path_col: str) -> DataFrame:
        relative_path = coalesce(get_relative_path(col(path_col), base_path), lit(""))
        return read_files(df.withColumn("name", relative_path), folder)

    paths = registry.groupBy("receipt_path").agg(F.min(ORDER_KEY).alias(ORDER_KEY))
    order_customers = ledger.select(ORDER_KEY, CUSTOMER_KEY)
    hot_keys = HotKeys.find(registry, ORDER_KEY)
    target_path = concat(
        receipt_folder(base_path), lit("/"), substring_index("receipt_path", "/", -1)
    )
    registered_targets = paths.selectExpr(
        "receipt_path AS target_path", "true AS claimed"
    )
    misplaced = (
        salted_join(paths, order_customers, [ORDER_KEY], hot_keys, "inner")
        .withColumn("target_path", target_path)
        .filter("target_path <> receipt_path")
    )
    hashed = with_file_contents(misplaced, "receipt_path").select(
        *misplaced.columns,
        col("found").alias("exists"),
        md5("content").alias("file_md5"),
    )
    candidates = (
        with_file_contents(hashed, "target_path")
        .drop("content")
        .join(registered_targets, "target_path", "left")
    )
    readable_path = when(isnotnull("file_md5"), col("receipt_path"))
    is_duplicate_target = col("receipt_path") != F.min(readable_path).over(
        Window.partitionBy("target_path")
    )
    action = (
        when(~col("exists"), "missing")
        .when(isnull("file_md5"), "unreadable")
        .when(col("found") | isnotnull("claimed") | is_duplicate_target, "blocked")
        .otherwise("moved")
    )
    return candidates.withColumn("action", action)


def _apply_moves_to_registry(registry: DataFrame, moves: DataFrame) -> DataFrame:
    targets = moves.select(
        "receipt_path", "target_path", col(CUSTOMER_KEY).alias("new_customer")
    )
    joined = salted_join(
        registry, targets, ["receipt_path"], HotKeys.find(registry, "receipt_path")
    )
    return joined.withColumns(
        {
            "receipt_path": coalesce("target_path", "receipt_path"),
            CUSTOMER_KEY: nvl2("target_path", "new_customer", CUSTOMER_KEY),
        }
    )
