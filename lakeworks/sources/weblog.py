"""Access-log ingestion: regex-declared parsing, the day-partitioned log table and
tab-separated external tables.

A good log line is ``ip TAB TAB TAB yyyyMMddHHmmss TAB request TAB page_size TAB
http_status TAB user agent``.  The whole line must fit :data:`LOG_PATTERN`; a line
that does not fit becomes a row whose columns are all NULL, the way a
regex-declared external table reads it.  Only the first token of the agent is
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.session import made_here, replace_mode
from lakeworks.sources.tables import read_partition, read_partitioned, table_exists, write_partitioned

# A field is a run of characters other than space, tab, CR, LF, FF and VT.
_FIELD = r"[^ \t\r\n\f\x0B]*"
# The access-log line layout: ip, three tabs, raw date, request, page size,
# HTTP status and the first token of the user agent; anything may follow.
LOG_PATTERN = (r"(?s)^(" + _FIELD + r")\t{3}(" + _FIELD + r")\t(" + _FIELD + r")\t([0-9]*)\t([0-9]*)\t("
               + _FIELD + r").*")

LOG_COLUMNS = ["ip", "request", "page_size", "http_status", "user_agent", "date"]
LOG_SCHEMA = ("ip string, request string, page_size int, http_status int, "
              "user_agent string, date string")
USERS_SCHEMA = "ip string, browser string, sex string, age int"


_SPACE = r"[ \t\r\n\f\x0B]"
_DIGITS = r"^[0-9]*\z"


def parse_log_lines(lines: DataFrame, line_col: str = "line", keep_raw_date: bool = False,
                    keep_line: bool = False) -> DataFrame:
    """Parse raw log lines into typed log rows, one output row per input line.

    The line is split once on its first seven tabs and each field is checked,
    which accepts exactly the lines :data:`LOG_PATTERN` matches: no white space
    in ip, raw date or request, two empty fields after the ip, digits only in
    page size and status, and the agent cut at its first white space.
    ``page_size`` and ``http_status`` are NULL when their field is empty or does
    not fit a 32-bit int; ``date`` is the first 8 characters (``yyyyMMdd``) of the
    raw date.  With ``keep_raw_date`` the full raw date is kept as ``raw_date``, and with
    ``keep_line`` the line itself.
    """
    parts = F.split(F.col(line_col), "\t", 8)
    field = [F.get(parts, i) for i in range(8)]
    matched = ((F.size(parts) == 8) & (field[1] == "") & (field[2] == "")
               & ~field[0].rlike(_SPACE) & ~field[3].rlike(_SPACE) & ~field[4].rlike(_SPACE)
               & field[5].rlike(_DIGITS) & field[6].rlike(_DIGITS))
    agent = F.regexp_extract(field[7], "^" + _FIELD, 0)
    raw_date = F.when(matched, field[3])
    cols = [
        F.when(matched, field[0]).alias("ip"),
        F.when(matched, field[4]).alias("request"),
        F.when(matched, field[5].try_cast("int")).alias("page_size"),
        F.when(matched, field[6].try_cast("int")).alias("http_status"),
        F.when(matched, agent).alias("user_agent"),
        F.substring(raw_date, 1, 8).alias("date"),
    ]
    if keep_raw_date:
        cols.append(raw_date.alias("raw_date"))
    if keep_line:
        cols.append(F.col(line_col))
    return lines.select(*cols)


def write_log_table(parsed: DataFrame, path: str) -> None:
    """Load parsed log rows into the day-partitioned log table at ``path``.

    Days absent from ``parsed`` stay as they were.  Days present in it are replaced in a
    table that this run made; to a table of an earlier run only new days can be added,
    because the library removes no files but its own.  Rows with a NULL date land
    in Spark's default partition and read back with a NULL date.
    """
    rows, spark = parsed.select(*LOG_COLUMNS), parsed.sparkSession
    add = not made_here(path) and table_exists(spark, path)
    if add:
        known = read_log_table(spark, path).select("date").distinct()
        clash = rows.select("date").distinct().intersect(known).first()
        if clash is not None:
            raise ValueError(f"{path} was not made by this run and already holds day {clash['date']}")
    write_partitioned(rows, path, ["date"], dynamic=not add, add=add)


def read_log_table(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read the day-partitioned log table with an explicit schema, so ``date`` stays text.

    With ``day`` only that partition folder is listed and read.
    """
    if day is not None:
        return read_partition(spark, path, LOG_SCHEMA, {"date": day}).select(*LOG_COLUMNS)
    return read_partitioned(spark, path, LOG_SCHEMA).select(*LOG_COLUMNS)


def register_tsv_table(spark: SparkSession, name: str, schema_ddl: str, location: str) -> DataFrame:
    """Declare a headerless tab-separated text folder as a session table and return it.

    Fields are unquoted; ``\\N`` marks NULL and an empty field stays an empty
    string, as in Hive's text format.  A field that does not parse as its
    declared type is NULL; missing trailing fields are NULL.
    """
    if not name.isidentifier():
        raise ValueError(f"not a plain table name: {name!r}")
    struct = StructType.fromDDL(schema_ddl)
    fields = []
    for i, field in enumerate(struct.fields):
        raw = f"get(f, {i})"
        fields.append(f"CASE WHEN {raw} = '\\\\N' THEN NULL "
                      f"ELSE try_cast({raw} AS {field.dataType.simpleString()}) END AS `{field.name}`")
    escaped = location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {', '.join(fields)} "
              f"FROM (SELECT split(value, '\\t', -1) AS f FROM text.`{escaped}`)")
    return spark.table(name)


def write_tsv_table(df: DataFrame, path: str) -> None:
    """Write rows as the headerless tab-separated text that :func:`register_tsv_table` reads."""
    (df.write.mode(replace_mode(path)).option("sep", "\t").option("quote", "")
       .option("nullValue", "\\N").option("emptyValue", "").option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
