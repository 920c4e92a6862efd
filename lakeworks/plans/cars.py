"""The car table, kept as a keyed table built from its write log ``car_writes``.

Key: partition columns (brand, model), clustering columns (engine,
acceleration).  The current table is the last write per key; the other jobs
store, look up, slice, change and empty it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import keyed
from lakeworks.operators.windows import neighbour_value
from lakeworks.session import job_dir, shared_root
from lakeworks.sources import versions
from lakeworks.sources.tables import read_table

KEY = ["brand", "model", "engine", "acceleration"]
PARTITION_KEY = ["brand", "model"]
COLUMNS = ["brand", "model", "engine", "acceleration", "drive_wheel", "turbo", "write_seq"]
SCHEMA = ("brand string, model string, engine string, acceleration float, drive_wheel string, "
          "turbo boolean, write_seq bigint")


def car_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_writes").select(*COLUMNS)


def latest_of(writes: DataFrame) -> DataFrame:
    return keyed.latest_per_key(writes, KEY, "write_seq").select(*COLUMNS)


def cars_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current car table: one row per key, the write with the largest write_seq wins.

    Writes with a NULL key column are refused.
    """
    return latest_of(car_writes(spark, tables_dir))


def store(spark: SparkSession, cars: DataFrame, path: str | None = None) -> str:
    """Write cars as a keyed table grouped by (brand, model), sorted by engine, acceleration."""
    path = path or job_dir(spark, "cars")
    keyed.write_keyed(cars, path, PARTITION_KEY, [F.col("engine"), F.col("acceleration")])
    return path


def read_cars(spark: SparkSession, path: str) -> DataFrame:
    return keyed.read_keyed(spark, path, SCHEMA).select(*COLUMNS)


def cars_keyed_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current table and read it back (rewriting the same rows is idempotent)."""
    return read_cars(spark, store(spark, latest_of(car_writes(spark, tables_dir))))


def _top_pairs(cars: DataFrame, n: int) -> list[tuple[str, str]]:
    rows = (cars.groupBy(*PARTITION_KEY).count()
            .orderBy(F.col("count").desc(), "brand", "model").limit(n).collect())
    return [(r.brand, r.model) for r in rows]


def _top_engine(cars: DataFrame, brand: str, model: str) -> str | None:
    row = (cars.filter((F.col("brand") == brand) & (F.col("model") == model))
           .groupBy("engine").count().orderBy(F.col("count").desc(), "engine").first())
    return row.engine if row else None


def cars_lookup(spark: SparkSession, tables_dir: str,
                partitions: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Current cars of the given (brand, model) partitions; default the two largest."""
    cars = latest_of(car_writes(spark, tables_dir))
    partitions = partitions if partitions is not None else _top_pairs(cars, 2)
    return keyed.lookup(cars, PARTITION_KEY, partitions)


def cars_slice(spark: SparkSession, tables_dir: str, brand: str | None = None, model: str | None = None,
               engine: str | None = None, lo: float | None = 1.0, hi: float | None = None) -> DataFrame:
    """Cars of one partition with a fixed engine and lo < acceleration <= hi."""
    cars = latest_of(car_writes(spark, tables_dir))
    if brand is None or model is None:
        pairs = _top_pairs(cars, 1)
        if not pairs:
            return cars
        (brand, model), = pairs
    if engine is None:
        engine = _top_engine(cars, brand, model)
    cond = keyed.key_range({"brand": brand, "model": model, "engine": engine}, "acceleration", lo, hi)
    return cars.filter(cond)


def cars_filter_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-wheel-drive cars with a turbo: a filter on non-key columns."""
    cars = latest_of(car_writes(spark, tables_dir))
    return cars.filter((F.col("drive_wheel") == F.lit("AWD")) & (F.col("turbo") == F.lit(True)))


def _split_log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The write log split into a base part and a later batch (every fifth write_seq)."""
    writes = car_writes(spark, tables_dir)
    in_batch = F.pmod(F.col("write_seq"), F.lit(5)) == 0
    return writes.filter(~in_batch), writes.filter(in_batch)


def _split_latest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Latest rows of the base part and of the batch, from one aggregation of the log.

    Each car key gets its latest base write and its latest batch write as two
    conditional aggregates.  The aggregate (one row per key, far smaller than
    the log) is checkpointed once, and both tables (and the batch keys used by
    the upsert) are read from it, so the log is scanned and shuffled once.
    """
    shared_root(spark)
    writes, _ = keyed.split_null_keys(car_writes(spark, tables_dir), KEY)
    in_batch = F.pmod(F.col("write_seq"), F.lit(5)) == 0
    payload = F.struct("write_seq", "drive_wheel", "turbo")
    both = writes.groupBy(*KEY).agg(F.max(F.when(~in_batch, payload)).alias("_base"),
                                    F.max(F.when(in_batch, payload)).alias("_batch")).checkpoint(eager=True)

    def side(name: str) -> DataFrame:
        return both.filter(F.col(name).isNotNull()).select(
            *KEY, *[F.col(f"{name}.{c}").alias(c) for c in ("drive_wheel", "turbo", "write_seq")]
        ).select(*COLUMNS)

    return side("_base"), side("_batch")


def cars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a batch of car rows to the table: new keys inserted, existing keys overwritten."""
    base, batch = _split_latest(spark, tables_dir)
    return keyed.upsert(base, batch, KEY)


def cars_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set ``turbo`` for the keys of a patch batch; absent keys become new rows."""
    base, batch = _split_latest(spark, tables_dir)
    return keyed.patch(base, batch.select(*KEY, "turbo"), KEY, ["turbo"])


def cars_delete(spark: SparkSession, tables_dir: str, deletions=None) -> DataFrame:
    """Delete whole partitions and slices.

    ``deletions`` is a list of ``(prefix dict, lo, hi)``; a range applies to
    acceleration (lo exclusive, hi inclusive).  The default deletes the largest
    (brand, model) partition and, in the second largest, the rows of its most
    common engine with acceleration > 1.
    """
    cars = latest_of(car_writes(spark, tables_dir))
    if deletions is None:
        pairs = _top_pairs(cars, 2)
        deletions = [({"brand": b, "model": m}, None, None) for b, m in pairs[:1]]
        deletions += [({"brand": b, "model": m, "engine": _top_engine(cars, b, m)}, 1.0, None) for b, m in pairs[1:]]
    conds = [keyed.key_range(prefix, "acceleration", lo, hi) for prefix, lo, hi in deletions]
    return keyed.delete_where(cars, conds)


def cars_truncate(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Empty a stored car table, by default one stored for this call: no rows, same schema."""
    if table is None:
        table = job_dir(spark, "car_versions")
        versions.add_rows(latest_of(car_writes(spark, tables_dir)), table, "brand")
    return keyed.truncate_table(spark, table).select(*COLUMNS)


HISTORY_SCHEMA = ("brand string, model string, engine string, acceleration float, drive_wheel string, turbo boolean, "
                  "valid_from bigint, valid_to bigint")
_STATE = ["engine", "acceleration", "drive_wheel", "turbo"]


def spans(writes: DataFrame) -> DataFrame:
    """Each state that a (brand, model) had, and from which write to which write it held.

    A span starts with a write whose state differs from that of the write just before it.
    """
    known, _ = keyed.split_null_keys(writes.select(*COLUMNS).distinct(), PARTITION_KEY)
    states = known.select(*PARTITION_KEY, F.col("write_seq").alias("valid_from"), F.struct(*_STATE).alias("state"))
    changes = (neighbour_value(states, PARTITION_KEY, "valid_from", "state", "last")
               .filter(~F.col("state").eqNullSafe(F.col("last"))).drop("last"))
    closed = neighbour_value(changes, PARTITION_KEY, "valid_from", "valid_from", "valid_to", after=True)
    return closed.select(*PARTITION_KEY, "state.*", "valid_from", "valid_to")


def add_to_history(spark: SparkSession, writes: DataFrame, path: str) -> DataFrame:
    """Add a batch of writes to the history stored at ``path``, which need not exist yet, and return it whole.

    Late writes may split spans that are already stored, so the writes themselves are
    kept beside the history, and the spans of the brands in the batch are worked out anew.
    """
    log, history = f"{path}/writes", f"{path}/history"
    versions.add_rows(writes.select(*COLUMNS), log, "brand")
    brands = [r.brand for r in writes.select("brand").dropna().distinct().collect()]
    versions.replace_parts(spans(versions.read_live(spark, log, SCHEMA, brands)), history, "brand", brands)
    return versions.read_live(spark, history, HISTORY_SCHEMA)


def cars_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every state of every car model, after adding the write log to the history in ``table``, by default a new one."""
    return add_to_history(spark, car_writes(spark, tables_dir), table or job_dir(spark, "car_history"))


def cars_copy(spark: SparkSession, tables_dir: str, min_brand_length: int = 5,
              target: str | None = None) -> DataFrame:
    """Upsert current cars with long brand names into a table keyed by (brand, model) only.

    ``target`` is the path of such a table, by default an empty one; the result is a new table.
    """
    cars = latest_of(car_writes(spark, tables_dir)).filter(F.length("brand") >= min_brand_length)
    rows = keyed.latest_per_key(cars, PARTITION_KEY, "write_seq").select(*COLUMNS)
    present = read_cars(spark, target) if target else spark.createDataFrame([], SCHEMA)
    merged = keyed.upsert(present, rows, PARTITION_KEY)
    path = job_dir(spark, "cars_by_model")
    keyed.write_keyed(merged, path, PARTITION_KEY)
    return read_cars(spark, path)


def cars_first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n cars in key order."""
    return latest_of(car_writes(spark, tables_dir)).orderBy(*KEY).limit(n)


# Reference SQL (DuckDB).
def _latest_sql(where: str = "TRUE") -> str:
    return f"""(SELECT brand, model, engine, acceleration, drive_wheel, turbo, write_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, model, engine, acceleration ORDER BY write_seq DESC) AS rn
  FROM car_writes WHERE brand IS NOT NULL AND model IS NOT NULL AND engine IS NOT NULL
    AND acceleration IS NOT NULL AND ({where})) WHERE rn = 1)"""


LATEST_SQL = "SELECT * FROM " + _latest_sql()
_WITH_LATEST = "WITH latest AS " + _latest_sql() + """,
pairs AS (SELECT brand, model, row_number() OVER (ORDER BY count(*) DESC, brand, model) AS r
          FROM latest GROUP BY brand, model),
p1 AS (SELECT brand, model FROM pairs WHERE r = 1),
p2 AS (SELECT brand, model FROM pairs WHERE r = 2),
e1 AS (SELECT engine FROM latest WHERE (brand, model) IN (SELECT * FROM p1) GROUP BY engine ORDER BY count(*) DESC, engine LIMIT 1),
e2 AS (SELECT engine FROM latest WHERE (brand, model) IN (SELECT * FROM p2) GROUP BY engine ORDER BY count(*) DESC, engine LIMIT 1)
"""
LOOKUP_SQL = _WITH_LATEST + """SELECT * FROM latest WHERE (brand, model) IN (SELECT brand, model FROM pairs WHERE r <= 2)"""
SLICE_SQL = _WITH_LATEST + """SELECT * FROM latest WHERE (brand, model) IN (SELECT * FROM p1)
  AND engine = (SELECT engine FROM e1) AND acceleration > 1"""
DELETE_SQL = _WITH_LATEST + """SELECT * FROM latest WHERE NOT (
  (brand, model) IN (SELECT * FROM p1)
  OR ((brand, model) IN (SELECT * FROM p2) AND engine = (SELECT engine FROM e2) AND acceleration > 1))"""
FILTER_SCAN_SQL = "SELECT * FROM " + _latest_sql() + " WHERE drive_wheel = 'AWD' AND turbo"
FIRST_ROWS_SQL = "SELECT * FROM " + _latest_sql() + " ORDER BY brand, model, engine, acceleration LIMIT 10"
UPSERT_SQL = f"""
WITH base AS {_latest_sql('write_seq % 5 <> 0')}, batch AS {_latest_sql('write_seq % 5 = 0')}
SELECT * FROM batch UNION ALL
SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM batch n WHERE n.brand = b.brand AND n.model = b.model
  AND n.engine = b.engine AND n.acceleration = b.acceleration)
"""
PATCH_SQL = f"""
WITH base AS {_latest_sql('write_seq % 5 <> 0')}, batch AS {_latest_sql('write_seq % 5 = 0')}
SELECT coalesce(b.brand, p.brand) AS brand, coalesce(b.model, p.model) AS model,
       coalesce(b.engine, p.engine) AS engine, coalesce(b.acceleration, p.acceleration) AS acceleration,
       b.drive_wheel, CASE WHEN p.brand IS NOT NULL THEN p.turbo ELSE b.turbo END AS turbo, b.write_seq
FROM base b FULL OUTER JOIN batch p ON b.brand = p.brand AND b.model = p.model AND b.engine = p.engine
  AND b.acceleration = p.acceleration
"""
TRUNCATE_SQL = "SELECT * FROM " + _latest_sql() + " WHERE FALSE"
COPY_SQL = f"""
SELECT brand, model, engine, acceleration, drive_wheel, turbo, write_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, model ORDER BY write_seq DESC) AS rn
  FROM {_latest_sql()} WHERE length(brand) > 4) WHERE rn = 1
"""

HISTORY_SQL = """
WITH w AS (SELECT DISTINCT * FROM car_writes WHERE brand IS NOT NULL AND model IS NOT NULL),
s AS (SELECT *, {'e': engine, 'a': acceleration, 'd': drive_wheel, 't': turbo} AS state FROM w),
l AS (SELECT *, lag(state) OVER k AS last, row_number() OVER k AS n FROM s WINDOW k AS (PARTITION BY brand, model ORDER BY write_seq))
SELECT brand, model, engine, acceleration, drive_wheel, turbo, write_seq AS valid_from,
       lead(write_seq) OVER (PARTITION BY brand, model ORDER BY write_seq) AS valid_to
FROM l WHERE n = 1 OR state IS DISTINCT FROM last
"""
