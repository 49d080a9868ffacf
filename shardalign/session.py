"""Session-level helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Largest side table that is broadcast, in rows and in bytes of its values.  Both
# are measured first; beyond either bound the join is left to a shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 100_000_000


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or files put them below this folder, so
    that every executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the scratch root (not yet created)."""
    return f"{scratch_root(spark)}/shardalign/{name}-{uuid.uuid4().hex}"


def value_bytes(df: DataFrame) -> Column:
    """About how many bytes the values of a row take: text and binary by length, arrays by element."""
    sizes = []
    for field in df.schema.fields:
        kind = field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(field.name), F.lit(0)) + 8)
        elif isinstance(kind, ArrayType):
            sizes.append(F.greatest(F.size(field.name), F.lit(0)) * 8 + 8)
        else:
            sizes.append(F.lit(8))
    return sum(sizes, F.lit(0)).cast("bigint")


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``BROADCAST_BYTES`` bytes of values."""
    rows, size = df.agg(F.count(F.lit(1)), F.sum(value_bytes(df))).first()
    return rows <= max_rows and (size or 0) <= BROADCAST_BYTES


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if its measured rows and bytes are within bounds.

    Beyond them both sides are shuffled.  That is not left to the optimizer, which
    goes by the size of Parquet files: row numbers take twenty times as much in memory.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df.hint("merge")


def written_table(df: DataFrame) -> DataFrame:
    """Evaluate a narrow table once, as Parquet below the shared scratch folder.

    Later uses read the written table: it is never recomputed, its lineage is
    cut (a lost executor costs nothing), and the optimizer knows its size.  So a
    listing of a few files is broadcast into joins and one of millions is
    shuffled, and a join on a frequent key can be split, which is not possible
    below an aggregation.
    """
    path = new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(table: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The rows of a narrow table, such as paths, over ``tasks`` tasks that read far more than the rows hold.

    Adaptive execution measures rows where they are shuffled.  It would take the
    vectors or images read from a few paths to be as small as the paths, and
    broadcast them into a join.  A frame made from an RDD has no measured size,
    so what is read from it is shuffled.
    """
    return table.sparkSession.createDataFrame(table.repartition(int(tasks), *keys).rdd, table.schema, verifySchema=False)


def lookup(
    small: DataFrame,
    large: DataFrame,
    keys: list[str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    unique: bool = False,
) -> DataFrame:
    """``small LEFT JOIN large USING keys`` where ``small`` holds few rows of interest.

    The distinct keys of ``small`` are broadcast (after a count) to filter
    ``large`` where it is read, so the large side is never shuffled; the
    matching rows are then joined back to ``small``.  Beyond the bound the
    left join is left to the optimizer.

    ``unique=True`` declares that ``keys`` identify at most one row of
    ``large``; the matching rows (then no more than the distinct keys) are
    broadcast back as well, so many rows of ``small`` sharing one key never
    meet in one task.
    """
    wanted = small.select(*keys).distinct()
    if not fits_broadcast(wanted, max_rows):
        return small.join(large, keys, "left")
    hits = large.join(F.broadcast(wanted), keys, "inner")
    return small.join(bounded_broadcast(hits, max_rows) if unique else hits, keys, "left")
