"""Airfield register jobs over ``airfields``.

Covers per-country totals, salted aggregation of the dominant country, layouts
(partitioned Parquet, ORC and JSON round trips, a keyed table by country,
region and ident), key audits, record clean-up, box searches, cubes, rollups
and lookups on the prepared table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.geo import parse_coordinates
from lakeworks.operators import keyed
from lakeworks.operators.boxjoin import nearby_pairs, within_box
from lakeworks.operators.cleaning import clean_records as _clean
from lakeworks.operators.nearest import nearest
from lakeworks.operators.sizing import small_side
from lakeworks.operators.skew import salted_collect, salted_count
from lakeworks.session import job_dir, replace_mode
from lakeworks.sources.tables import format_roundtrip, read_partition, read_table, write_partitioned

COLUMNS = ["ident", "type", "name", "elevation_ft", "iso_country", "iso_region", "municipality",
           "coordinates"]
SCHEMA = ("ident string, type string, name string, elevation_ft int, iso_country string, "
          "iso_region string, municipality string, coordinates string")
KEY = ["iso_country", "iso_region", "ident"]
PREPARED_COLUMNS = ["ident", "type", "name", "elevation_ft", "iso_country", "iso_region",
                    "municipality", "longitude", "latitude"]
PREPARED_SCHEMA = ("ident string, type string, name string, elevation_ft int, municipality string, "
                   "longitude double, latitude double, iso_country string, iso_region string")
LOOKUP_COLUMNS = ["iso_country", "iso_region", "ident", "type", "name", "elevation_ft",
                  "municipality", "longitude", "latitude"]
DEFAULT_PROBES = [(1, 0.0, 0.0, 30.0, 20.0), (2, 179.0, 0.0, 3.0, 90.0), (3, -100.0, 40.0, 5.0, 5.0)]


def airfields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airfields", SCHEMA)


def airfield_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its country's row count and elevation sum.

    The per-country totals are aggregated first (partial aggregation absorbs the
    dominant country), checked for size, and joined back, so no task has to hold
    a whole country as a window partition would.
    """
    rows = airfields(spark, tables_dir)
    totals = rows.groupBy("iso_country").agg(
        F.count(F.lit(1)).alias("country_n"),
        F.sum("elevation_ft").cast("long").alias("country_elevation"))
    totals_side = small_side(totals.withColumnRenamed("iso_country", "_t_country"))
    joined = rows.join(totals_side, rows["iso_country"].eqNullSafe(totals_side["_t_country"]), "left")
    return joined.select("ident", "iso_country", "elevation_ft", "country_n", "country_elevation")


def region_ident_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted list of the non-NULL idents of each region (repeats kept)."""
    return airfields(spark, tables_dir).groupBy("iso_region").agg(
        F.sort_array(F.collect_list("ident")).alias("idents"))


def salted_country_counts(spark: SparkSession, tables_dir: str, salts: int = 10) -> DataFrame:
    """Row counts per (country, salt); the salt is a hash of the row's values."""
    return salted_count(airfields(spark, tables_dir), ["iso_country"], salts)


def salted_ident_lists(spark: SparkSession, tables_dir: str, salts: int = 10) -> DataFrame:
    """Per-country sorted ident lists built by (country, salt) first, then by country."""
    return salted_collect(airfields(spark, tables_dir), ["iso_country"], "ident", salts, "idents")


def most_common(df: DataFrame, column: str):
    row = (df.groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc_nulls_last()).first())
    return row[column] if row else None


def airfields_partitioned_write(spark: SparkSession, tables_dir: str, country: str | None = None,
                                path: str | None = None) -> DataFrame:
    """Write the register partitioned by country and read one country's folder back."""
    rows = airfields(spark, tables_dir)
    if country is None:
        country = most_common(rows, "iso_country")
    path = path or job_dir(spark, "airfields_by_country")
    write_partitioned(rows, path, ["iso_country"])
    return read_partition(spark, path, SCHEMA, {"iso_country": country}).select(*COLUMNS)


def airfields_format_roundtrip(spark: SparkSession, tables_dir: str,
                               formats: tuple[str, ...] = ("orc", "json")) -> DataFrame:
    """Write the register in each format, read it back with the input schema, tag the format."""
    rows = airfields(spark, tables_dir)
    base = job_dir(spark, "airfields_formats")
    parts = [format_roundtrip(spark, rows, f"{base}/{fmt}", fmt).select(F.lit(fmt).alias("format"), *COLUMNS)
             for fmt in formats]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def airfield_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated keys of the register under the key (country, region, ident)."""
    return keyed.key_audit(airfields(spark, tables_dir), KEY)


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate, drop empty rows, fill, replace 'closed', keep elevation >= 0, project."""
    return _clean(airfields(spark, tables_dir),
                  fill={"elevation_ft": 0, "municipality": "n/a"},
                  replace={"closed": "closed_airfield"},
                  keep=F.col("elevation_ft") >= 0,
                  columns=["ident", "name", "type", "iso_country", "municipality", "elevation_ft"])


def with_coordinates(rows: DataFrame) -> DataFrame:
    lon, lat = parse_coordinates(F.col("coordinates"))
    return rows.withColumn("longitude", lon).withColumn("latitude", lat)


def prepare(rows: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(prepared rows, rows set aside with a reason) from the raw register."""
    clean, aside = keyed.quarantine(rows, KEY, materialize)
    return with_coordinates(clean).select(*PREPARED_COLUMNS), aside


def store_prepared(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Prepare the register and write it keyed by (country, region) folders, sorted by ident.

    Rows set aside are written next to it under ``quarantine``.
    """
    path = path or job_dir(spark, "airports")
    prepared, aside = prepare(airfields(spark, tables_dir), materialize=True)
    keyed.write_keyed(prepared, f"{path}/table", ["iso_country", "iso_region"], [F.col("ident")],
                      folders=True)
    aside.write.mode(replace_mode(path)).parquet(f"{path}/quarantine")
    return f"{path}/table"


def read_prepared(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read_keyed(spark, table, PREPARED_SCHEMA)


def airports_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored keyed airport table, read back."""
    return read_prepared(spark, store_prepared(spark, tables_dir)).select(*PREPARED_COLUMNS)


def airfields_in_region(spark: SparkSession, tables_dir: str, country: str = "RU",
                        region: str | None = None, table: str | None = None) -> DataFrame:
    """Prepared airfields of one (country, region), read from that folder of ``table`` only.

    Without ``table`` the register is prepared and stored first.
    """
    table = table or store_prepared(spark, tables_dir)
    if region is None:
        country_rows = keyed.read_keyed_partition(spark, table, PREPARED_SCHEMA, {"iso_country": country})
        region = most_common(country_rows, "iso_region")
    rows = keyed.read_keyed_partition(spark, table, PREPARED_SCHEMA,
                                      {"iso_country": country, "iso_region": region})
    return rows.select(*LOOKUP_COLUMNS).orderBy("ident")


def nearest_airfields(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other airfields of every prepared airfield, wherever they lie."""
    rows, _ = prepare(airfields(spark, tables_dir))
    return nearest(rows, KEY, k).select(
        *KEY, "rank", *[F.col(f"near.{c}").alias(n) for c, n in zip(KEY, ("near_country", "near_region", "near_ident"))],
        "distance_m")


def airfields_high_elevation(spark: SparkSession, tables_dir: str, min_elevation: int = 100) -> DataFrame:
    """Prepared airfields above an elevation (a filter on a non-key column)."""
    rows, _ = prepare(airfields(spark, tables_dir))
    return (rows.filter(F.col("elevation_ft") > F.lit(min_elevation)).select(*LOOKUP_COLUMNS)
            .orderBy(*KEY))


def airfields_name_prefix(spark: SparkSession, tables_dir: str, prefix: str = "T") -> DataFrame:
    """Prepared airfields whose name starts with ``prefix`` (case-sensitive)."""
    rows, _ = prepare(airfields(spark, tables_dir))
    return rows.filter(F.col("name").startswith(prefix)).select(*LOOKUP_COLUMNS).orderBy(*KEY)


def country_region_counts(spark: SparkSession, tables_dir: str, country: str = "RU") -> DataFrame:
    return (airfields(spark, tables_dir).filter(F.col("iso_country") == F.lit(country))
            .groupBy("iso_region").agg(F.count(F.lit(1)).alias("n")))


def airfields_by_country_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airfields(spark, tables_dir).groupBy("iso_country", "type").agg(
        F.count(F.lit(1)).alias("n"), F.count("elevation_ft").alias("n_elevation"),
        F.sum("elevation_ft").cast("long").alias("sum_elevation"))


def country_type_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every (country, type) pair of values seen, 0 where a pair is absent.

    Every country is expanded with the set of all types, so rows are never paired up.
    """
    rows = airfields(spark, tables_dir)
    types = rows.select(F.collect_set(F.struct("type"))).scalar()  # structs keep a NULL type
    grid = rows.select("iso_country").distinct().select(
        F.col("iso_country").alias("_country"), F.explode(types).alias("_type"))
    counts = rows.groupBy("iso_country", "type").agg(F.count(F.lit(1)).alias("n"))
    same = F.col("_country").eqNullSafe(F.col("iso_country")) & F.col("_type.type").eqNullSafe(F.col("type"))
    return grid.join(counts, same, "left").select(
        F.col("_country").alias("iso_country"), F.col("_type.type").alias("type"), F.coalesce("n", F.lit(0)).alias("n"))


def airfields_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over every combination of country and type; level bit 1 = country
    totalled, bit 2 = type totalled."""
    return airfields(spark, tables_dir).cube("iso_country", "type").agg(
        (F.grouping("iso_country") + F.grouping("type") * 2).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n")).select("iso_country", "type", "level", "n")


def airfields_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and top elevation by region, rolled up to country (level 1) and overall (3)."""
    return airfields(spark, tables_dir).rollup("iso_country", "iso_region").agg(
        (F.grouping("iso_country") * 2 + F.grouping("iso_region")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n"), F.max("elevation_ft").alias("max_elevation")) \
        .select("iso_country", "iso_region", "level", "n", "max_elevation")


def located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an ident and valid coordinates."""
    return (with_coordinates(airfields(spark, tables_dir))
            .filter(F.col("ident").isNotNull() & F.col("longitude").isNotNull()))


def points_within_box(spark: SparkSession, tables_dir: str, probes=None) -> DataFrame:
    """For each probe (id, lon, lat, dlon, dlat), the airfields inside its box."""
    probe_df = spark.createDataFrame(probes or DEFAULT_PROBES,
                                     "probe_id int, lon double, lat double, dlon double, dlat double")
    hits = within_box(located(spark, tables_dir), probe_df)
    return hits.select("probe_id", "ident").distinct()


def nearby_airfield_pairs(spark: SparkSession, tables_dir: str, d: float = 0.05) -> DataFrame:
    """Distinct ident pairs (a < b) lying within ``d`` degrees of each other."""
    return nearby_pairs(located(spark, tables_dir), d)


# Reference SQL (DuckDB).
_COORD = r"^(-?[0-9]+(?:\.[0-9]+)?) *, *(-?[0-9]+(?:\.[0-9]+)?)$"
PREPARED_SQL = f"""
d AS (SELECT DISTINCT * FROM airfields),
k AS (SELECT iso_country, iso_region, ident, count(*) AS n FROM d GROUP BY iso_country, iso_region, ident),
c AS (SELECT d.*, regexp_matches(coordinates, '{_COORD}') AS ok,
             TRY_CAST(regexp_extract(coordinates, '{_COORD}', 1) AS DOUBLE) AS lo,
             TRY_CAST(regexp_extract(coordinates, '{_COORD}', 2) AS DOUBLE) AS la FROM d),
p AS (
  SELECT ident, type, name, elevation_ft, iso_country, iso_region, municipality,
         CASE WHEN ok AND lo BETWEEN -180 AND 180 AND la BETWEEN -90 AND 90 THEN lo END AS longitude,
         CASE WHEN ok AND lo BETWEEN -180 AND 180 AND la BETWEEN -90 AND 90 THEN la END AS latitude
  FROM c JOIN k USING (iso_country, iso_region, ident) WHERE k.n = 1
)"""
LOCATED_SQL = f"""
located AS (
  SELECT ident, CAST(regexp_extract(coordinates, '{_COORD}', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(coordinates, '{_COORD}', 2) AS DOUBLE) AS lat
  FROM airfields WHERE ident IS NOT NULL AND regexp_matches(coordinates, '{_COORD}')
),
valid AS (SELECT * FROM located WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)"""
_LON_GAP = "least(abs({a} - {b}) % 360, 360 - abs({a} - {b}) % 360)"

COUNTRY_TOTALS_SQL = """
SELECT a.ident, a.iso_country, a.elevation_ft, t.country_n, t.country_elevation
FROM airfields a JOIN (
  SELECT iso_country, count(*) AS country_n, CAST(sum(elevation_ft) AS BIGINT) AS country_elevation
  FROM airfields GROUP BY iso_country) t ON a.iso_country IS NOT DISTINCT FROM t.iso_country
"""
REGION_IDENT_LISTS_SQL = """
SELECT iso_region, coalesce(list_sort(list(ident) FILTER (WHERE ident IS NOT NULL)), []) AS idents
FROM airfields GROUP BY iso_region
"""
COUNTRY_IDENT_LISTS_SQL = """
SELECT iso_country, coalesce(list_sort(list(ident) FILTER (WHERE ident IS NOT NULL)), []) AS idents
FROM airfields GROUP BY iso_country
"""
PARTITIONED_WRITE_SQL = """
SELECT ident, type, name, elevation_ft, iso_country, iso_region, municipality, coordinates FROM airfields
WHERE iso_country = (SELECT iso_country FROM airfields GROUP BY iso_country ORDER BY count(*) DESC, iso_country LIMIT 1)
"""
FORMAT_ROUNDTRIP_SQL = """
SELECT 'orc' AS format, * FROM airfields UNION ALL SELECT 'json' AS format, * FROM airfields
"""
KEY_AUDIT_SQL = """
WITH r AS (SELECT ident, type, name, elevation_ft, iso_country, iso_region, municipality, coordinates,
                  count(*) AS c FROM airfields GROUP BY ALL),
k AS (SELECT iso_country, iso_region, ident, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
      FROM r GROUP BY iso_country, iso_region, ident)
SELECT *, CASE WHEN iso_country IS NULL OR iso_region IS NULL OR ident IS NULL THEN 'null_key'
               WHEN n_distinct = 1 THEN 'repeated_row' ELSE 'conflicting_rows' END AS problem
FROM k WHERE iso_country IS NULL OR iso_region IS NULL OR ident IS NULL OR n_rows >= 2
"""
CLEAN_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM airfields),
e AS (SELECT * FROM d WHERE NOT (ident IS NULL AND type IS NULL AND name IS NULL AND elevation_ft IS NULL
      AND iso_country IS NULL AND iso_region IS NULL AND municipality IS NULL AND coordinates IS NULL)),
f AS (SELECT ident, type, name, coalesce(elevation_ft, 0) AS elevation_ft, iso_country, iso_region,
             coalesce(municipality, 'n/a') AS municipality, coordinates FROM e),
g AS (SELECT
  CASE WHEN ident = 'closed' THEN 'closed_airfield' ELSE ident END AS ident,
  CASE WHEN type = 'closed' THEN 'closed_airfield' ELSE type END AS type,
  CASE WHEN name = 'closed' THEN 'closed_airfield' ELSE name END AS name,
  elevation_ft,
  CASE WHEN iso_country = 'closed' THEN 'closed_airfield' ELSE iso_country END AS iso_country,
  CASE WHEN municipality = 'closed' THEN 'closed_airfield' ELSE municipality END AS municipality
  FROM f)
SELECT ident, name, type, iso_country, municipality, elevation_ft FROM g WHERE elevation_ft >= 0
"""
AIRPORTS_PREPARE_SQL = "WITH " + PREPARED_SQL + "\nSELECT * FROM p"
_LOOKUP = ("SELECT iso_country, iso_region, ident, type, name, elevation_ft, municipality, longitude, "
           "latitude FROM p")
IN_REGION_SQL = "WITH " + PREPARED_SQL + "\n" + _LOOKUP + """
WHERE iso_country = 'RU' AND iso_region = (SELECT iso_region FROM p WHERE iso_country = 'RU'
  GROUP BY iso_region ORDER BY count(*) DESC, iso_region LIMIT 1)
ORDER BY ident
"""
HIGH_ELEVATION_SQL = "WITH " + PREPARED_SQL + "\n" + _LOOKUP + " WHERE elevation_ft > 100 ORDER BY 1, 2, 3"
NAME_PREFIX_SQL = "WITH " + PREPARED_SQL + "\n" + _LOOKUP + " WHERE starts_with(name, 'T') ORDER BY 1, 2, 3"
COUNTRY_REGION_COUNTS_SQL = """
SELECT iso_region, count(*) AS n FROM airfields WHERE iso_country = 'RU' GROUP BY iso_region
"""
BY_COUNTRY_TYPE_SQL = """
SELECT iso_country, type, count(*) AS n, count(elevation_ft) AS n_elevation,
       CAST(sum(elevation_ft) AS BIGINT) AS sum_elevation
FROM airfields GROUP BY iso_country, type
"""
COUNTRY_TYPE_GRID_SQL = """
SELECT c.iso_country, t.type, count(a.iso_country) AS n
FROM (SELECT DISTINCT iso_country FROM airfields) c CROSS JOIN (SELECT DISTINCT type FROM airfields) t
LEFT JOIN airfields a ON a.iso_country IS NOT DISTINCT FROM c.iso_country AND a.type IS NOT DISTINCT FROM t.type
GROUP BY c.iso_country, t.type
"""
CUBE_SQL = """
SELECT iso_country, type, CAST(grouping(iso_country) + 2 * grouping(type) AS INTEGER) AS level, count(*) AS n
FROM airfields GROUP BY CUBE (iso_country, type)
"""
ROLLUP_SQL = """
SELECT iso_country, iso_region, CAST(2 * grouping(iso_country) + grouping(iso_region) AS INTEGER) AS level,
       count(*) AS n, max(elevation_ft) AS max_elevation
FROM airfields GROUP BY ROLLUP (iso_country, iso_region)
"""
POINTS_WITHIN_BOX_SQL = "WITH " + LOCATED_SQL + """,
probes(probe_id, plon, plat, dlon, dlat) AS (VALUES (1, 0.0::DOUBLE, 0.0::DOUBLE, 30.0::DOUBLE, 20.0::DOUBLE),
  (2, 179.0, 0.0, 3.0, 90.0), (3, -100.0, 40.0, 5.0, 5.0))
SELECT DISTINCT CAST(probe_id AS INTEGER) AS probe_id, ident FROM valid, probes
WHERE abs(lat - plat) <= dlat AND """ + _LON_GAP.format(a="lon", b="plon") + """ <= dlon
"""
NEARBY_PAIRS_SQL = "WITH " + LOCATED_SQL + """
SELECT DISTINCT a.ident AS ident_a, b.ident AS ident_b FROM valid a JOIN valid b
ON a.ident < b.ident AND abs(a.lat - b.lat) <= 0.05 AND """ + _LON_GAP.format(a="a.lon", b="b.lon") + """ <= 0.05
"""
NEAREST_SQL = "WITH " + PREPARED_SQL + """,
places AS (SELECT iso_country, iso_region, ident, radians(longitude) AS x, radians(latitude) AS y FROM p
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
pairs AS (SELECT a.iso_country, a.iso_region, a.ident, b.iso_country AS near_country, b.iso_region AS near_region,
             b.ident AS near_ident, CAST(round(2 * 6371000 * asin(least(1, sqrt(
               power(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * power(sin((b.x - a.x) / 2), 2))))) AS BIGINT) AS distance_m
      FROM places a JOIN places b ON (a.iso_country, a.iso_region, a.ident) <> (b.iso_country, b.iso_region, b.ident))
SELECT iso_country, iso_region, ident,
       CAST(row_number() OVER (PARTITION BY iso_country, iso_region, ident
                               ORDER BY distance_m, near_country, near_region, near_ident) AS INTEGER) AS rank,
       near_country, near_region, near_ident, distance_m
FROM pairs QUALIFY rank <= 3
"""
