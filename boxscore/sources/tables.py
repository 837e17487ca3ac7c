"""Typed scans of the survey tables and size-checked broadcast.

``SurveyTables`` reads each input once per session with its declared
schema, so a file whose columns do not match fails at read time instead
of producing silently re-typed columns.  Dimension tables are
broadcast only after their row count has been checked against a limit;
beyond it the join is left to the planner (sort-merge or AQE's own
runtime broadcast decision).
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
GOAL = T.DecimalType(4, 3)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "responses": _schema(
        ("survey_id", L), ("question_key", I), ("service_code", S), ("value", S),
        ("received_date", D), ("discharge_date", D), ("account_key", L),
        ("patient_key", L), ("physician_key", L), ("department_key", L),
        ("loaded_at", TS),
    ),
    "questions": _schema(("question_key", I), ("variable_name", S), ("service_code", S)),
    "question_attrs": _schema(("question_key", I), ("domain", S), ("question_text", S)),
    "accounts": _schema(("account_key", L), ("record_number", L)),
    "patients": _schema(
        ("patient_key", L), ("last_name", S), ("first_name", S), ("birth_date", D), ("sex", S),
    ),
    "physicians": _schema(
        ("physician_key", L), ("physician_name", S), ("physician_department", S),
        ("physician_division", S), ("provider_number", S),
    ),
    "departments": _schema(("department_key", L), ("department_id", L), ("department_name", S)),
    "locations": _schema(
        ("department_id", L), ("service_line", S), ("area_id", I), ("area_name", S),
    ),
    "unit_service_lines": _schema(("unit", S), ("service_line", S)),
    "unit_crosswalk": _schema(
        ("fiscal_year", I), ("department_id", S), ("department_name", S), ("goal_unit", S),
    ),
    "goal_sheet": _schema(
        ("programme", S), ("fiscal_year", I), ("service_line", S), ("unit", S),
        ("department_id", S), ("department_name", S), ("domain", S), ("goal", GOAL),
    ),
    "legacy_goals": _schema(
        ("service_code", S), ("fiscal_year", I), ("service_line", S), ("unit", S),
        ("domain", S), ("goal", GOAL), ("loaded_at", TS),
    ),
    "goals": _schema(
        ("service_code", S), ("fiscal_year", I), ("service_line", S), ("unit", S),
        ("department_id", S), ("department_name", S), ("domain", S), ("goal", GOAL),
        ("loaded_at", TS),
    ),
}

# Largest row count broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# Answers that one task groups by survey, some hundred MB with all that is joined to them.
ANSWERS_PER_TASK = 500_000
# Files whose schema is checked at the same time.
FOOTER_THREADS = 16


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def scan_table(spark: SparkSession, location: str, schema: T.StructType,
               name: str = "table") -> DataFrame:
    """Read a Parquet table and check it against ``schema``.

    The file schema is compared with the declared one before any rows are
    read; the projection to the declared columns lets Catalyst prune the
    scan to what each report uses.
    """
    df = spark.read.parquet(location)
    return check_schema(df, schema, name)


def check_every_file(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Fail unless each file behind ``df`` has the declared columns and types.

    Spark takes a table's schema from one of its files and fills a column
    that another file lacks with NULL.  Only the files' footers are read here.
    """
    def check(path: str) -> None:
        check_schema(df.sparkSession.read.parquet(unquote(path)), schema, f"{name}: {path}")

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        list(pool.map(check, df.inputFiles()))
    return df


def filesystem(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the cluster's file system has ``path``, which the driver's own disk may not."""
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def table_location(spark: SparkSession, root: str, name: str) -> str:
    """Path of one table below a data folder: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    file_form = posixpath.join(root, f"{name}.parquet")
    return file_form if path_exists(spark, file_form) else posixpath.join(root, name)


class SurveyTables:
    """The survey inputs below one data folder, read lazily with schemas.

    ``goals`` can be supplied (a candidate or freshly loaded goal table);
    otherwise callers build it from the goal sheet with the goal loads.
    """

    def __init__(self, spark: SparkSession, root: str, goals: DataFrame | None = None,
                 broadcast_row_limit: int = BROADCAST_ROW_LIMIT):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}
        self._goals = goals
        self.broadcast_row_limit = broadcast_row_limit

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name == "goals" and self._goals is not None:
            return self._goals
        if name not in self._cache:
            self._cache[name] = scan_table(
                self.spark, table_location(self.spark, self.root, name), SCHEMAS[name], name)
        return self._cache[name]

    def with_goals(self, goals: DataFrame) -> "SurveyTables":
        other = SurveyTables(self.spark, self.root, goals, self.broadcast_row_limit)
        other._cache, other._counts = self._cache, self._counts
        return other

    def with_responses(self, responses: DataFrame) -> "SurveyTables":
        """The same tables with other answers, such as those of some deliveries only."""
        other = SurveyTables(self.spark, self.root, self._goals, self.broadcast_row_limit)
        other._cache = {**self._cache, "responses": responses}
        other._counts = {name: n for name, n in self._counts.items() if name != "responses"}
        return other

    def row_count(self, name: str) -> int:
        if name == "goals" and self._goals is not None:
            return self._goals.count()
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def survey_tasks(self) -> int:
        """Number of tasks that share the answers by survey.

        It follows the number of stored answers, so that a task gets no more of
        them when there are more in all.
        """
        if "stored answers" not in self._counts:
            stored = scan_table(self.spark, table_location(self.spark, self.root, "responses"), SCHEMAS["responses"])
            self._counts["stored answers"] = stored.count()
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                   -(-self._counts["stored answers"] // ANSWERS_PER_TASK))

    def beside_answers(self, surveys: DataFrame) -> DataFrame:
        """A table partitioned by survey, in as many parts as the answers, so that a join moves no answers."""
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return surveys if self.survey_tasks() == usual else surveys.repartition(self.survey_tasks(), "survey_id")

    @property
    def has_own_goals(self) -> bool:
        return self._goals is not None

    def small(self, name: str) -> DataFrame:
        """The table, broadcast when its checked row count is within the limit."""
        df = self.table(name)
        return broadcast_if_within(df, self.row_count(name), self.broadcast_row_limit)


def broadcast_if_within(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a proven upper bound on its rows is within ``limit``.

    ``row_bound`` must bound ``df``'s rows: a filter, projection or
    distinct of a counted table is bounded by that table's count.  Beyond
    the limit the DataFrame is returned unhinted and the planner shuffles.
    """
    return F.broadcast(df) if row_bound <= limit else df
