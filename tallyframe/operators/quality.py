"""Data-quality rules for the clean table and the post-build table tests.

All row rules are evaluated in one aggregation over the table, so checking
costs one scan however many rules there are.  Only the rule counts and a
bounded sample of failure cases ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.parsing import MISSING_TOKENS, is_missing
from tallyframe.operators.reshape import day_cells, day_dates
from tallyframe.schema import CLEAN_TABLE_CONTRACT, LOCATION, UNSPECIFIED
from tallyframe.sources.feeds import WideFeed

# Share of rows that must satisfy deaths <= confirmed, as a strict lower bound.
PASS_RATIO_PERCENT = 99

# Failure cases quoted in a gate error.
SAMPLE_SIZE = 20


class DataQualityError(Exception):
    """Raised when a table fails its quality rules; nothing is published."""


@dataclass(frozen=True)
class RowRule:
    """A row-level rule: ``broken`` is true on rows that break it."""

    name: str
    broken: Column


def row_rules() -> list[RowRule]:
    """The clean table's row rules, in report order.

    NULL passes the range and minimum rules; for deaths <= confirmed a NULL on
    either side is a failure.
    """
    def not_null(c: str) -> RowRule:
        return RowRule(f"not_null:{c}", F.col(c).isNull())

    def out_of_range(c: str, lo: float, hi: float) -> RowRule:
        return RowRule(f"range:{c}", F.coalesce(~F.col(c).between(lo, hi), F.lit(False)))

    def below_zero(c: str) -> RowRule:
        return RowRule(f"min:{c}", F.coalesce(F.col(c) < 0, F.lit(False)))

    return [
        not_null("province_state"),
        not_null("country_region"),
        not_null("is_data_correction"),
        not_null("date"),
        out_of_range("latitude", -90, 90),
        out_of_range("longitude", -180, 180),
        below_zero("cumulative_confirmed"),
        below_zero("cumulative_deaths"),
        RowRule(
            "deaths_le_confirmed",
            ~F.coalesce(F.col("cumulative_deaths") <= F.col("cumulative_confirmed"), F.lit(False)),
        ),
    ]


def rule_report(clean: DataFrame) -> DataFrame:
    """One row per rule: rule, failures, passed; computed in a single pass.

    Every rule passes at zero failures except deaths_le_confirmed, which
    passes when the other rows are strictly more than 99% of all rows; an
    empty table fails it.
    """
    rules = row_rules()
    counts = clean.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(r.broken).alias(f"_f{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"_f{i}").cast("bigint").alias("failures"))
            for i, r in enumerate(rules)
        ]
    )
    exploded = counts.select("_rows", F.inline(entries))
    ratio_ok = ((F.col("_rows") - F.col("failures")) * 100 > F.col("_rows") * PASS_RATIO_PERCENT) & (
        F.col("_rows") > 0
    )
    passed = F.when(F.col("rule") == "deaths_le_confirmed", ratio_ok).otherwise(F.col("failures") == 0)
    return exploded.select("rule", "failures", passed.alias("passed"))


def rule_counts() -> dict[str, Column]:
    """Rows that break each rule, as aggregates to take while a table is written."""
    return {rule.name: F.count_if(rule.broken) for rule in row_rules()}


def enforce_counts(rows: int, counts: dict[str, int], clean: DataFrame) -> None:
    """Raise ``DataQualityError`` when ``rule_counts`` taken over ``rows`` rows break a rule; ``clean`` gives the examples."""
    broken = {r.name: counts[r.name] for r in row_rules() if r.name != "deaths_le_confirmed" and counts[r.name]}
    failures = counts["deaths_le_confirmed"]
    if not (rows and (rows - failures) * 100 > rows * PASS_RATIO_PERCENT):
        broken["deaths_le_confirmed"] = failures
    if broken:
        refuse(broken, clean)


def unreadable(cell: Column, pattern: str, number: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True for text that is neither missing nor a number: it must match the pattern and fit the type."""
    digits = F.when(cell.endswith(".0"), F.left(cell, F.length(cell) - 2)).otherwise(cell) if number == "bigint" else cell
    return ~is_missing(cell, tokens) & (~cell.rlike(pattern) | digits.try_cast(number).isNull())


def _is_unreadable_count(cell: Column) -> Column:
    return unreadable(cell, r"^-?[0-9]+(\.0)?\z", "bigint")


def _is_unreadable_coordinate(cell: Column) -> Column:
    return unreadable(cell, r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z", "double")


def unreadable_cells(feed: WideFeed) -> DataFrame:
    """One row per cell of a feed that holds neither a number nor a missing value.

    Columns: feed, province_state, country_region, column_name, date (NULL for coordinates) and cell, all text as
    published.  Cells are tested in the wide rows; only unreadable ones become rows.
    """
    province, country, *coordinates = feed.id_columns
    entry = lambda name, date, cell: F.struct(name.alias("column_name"), date.alias("date"), cell.alias("cell"))
    names = F.expr("array(" + ", ".join("'" + d.header.replace("'", "\\'") + "'" for d in feed.days) + ")")
    places = F.transform(day_cells(feed), lambda cell, i: F.struct(i.alias("place"), cell.alias("cell")))
    days = F.transform(
        F.filter(places, lambda p: _is_unreadable_count(p["cell"])),
        lambda p: entry(F.get(names, p["place"]), F.get(day_dates(feed.days), p["place"]), p["cell"]),
    )
    others = F.array(*[
        F.when(_is_unreadable_coordinate(F.col(c)), entry(F.lit(c), F.lit(None).cast("date"), F.col(c))) for c in coordinates
    ])
    found = F.concat(F.filter(others, lambda cell: cell.isNotNull()), days) if feed.days else F.filter(others, lambda c: c.isNotNull())
    return feed.frame.select(
        F.lit(feed.name).alias("feed"), F.col(province).alias("province_state"), F.col(country).alias("country_region"), F.inline(found)
    )


class Watched:
    """A feed whose unreadable cells are counted while something else reads it."""

    def __init__(self, feed: WideFeed) -> None:
        self.source, self.observation = feed, Observation()
        bad = F.size(F.filter(day_cells(feed), _is_unreadable_count))
        for column in feed.id_columns[2:]:
            bad = bad + F.coalesce(_is_unreadable_coordinate(F.col(column)), F.lit(False)).cast("int")
        self.feed = replace(feed, frame=feed.frame.observe(self.observation, F.sum(bad).alias("cells")))

    def enforce(self) -> None:
        """Raise ``DataQualityError`` if the finished read met such a cell; the error names up to 20 of them."""
        count = self.observation.get["cells"] or 0
        if count:
            where = [
                f"{r.feed}: {r.province_state or UNSPECIFIED}, {r.country_region}, {r.date or r.column_name}: {r.cell!r}"
                for r in unreadable_cells(self.source).limit(SAMPLE_SIZE).collect()
            ]
            raise DataQualityError("\n".join([f"feeds not loaded, {count} unreadable cells in {self.source.name}:", *where]))


def failure_rows(clean: DataFrame) -> DataFrame:
    """One row per clean-table row and row rule it breaks (repeats kept)."""
    rules = row_rules()
    broken = F.filter(
        F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    return (
        clean.select(*LOCATION, "date", "cumulative_confirmed", "cumulative_deaths", broken.alias("_rules"))
        .where(F.size("_rules") > 0)
        .select(
            F.explode("_rules").alias("rule"),
            *LOCATION,
            "date",
            "cumulative_confirmed",
            "cumulative_deaths",
        )
    )


def enforce(clean: DataFrame) -> DataFrame:
    """Run the gate and return the table, or raise ``DataQualityError``."""
    checked_report(clean)
    return clean


def checked_report(clean: DataFrame) -> DataFrame:
    """The gate's report when every rule passes; otherwise ``DataQualityError``.

    The error gives the number of failure cases (rows x broken row rules, plus
    one for a failed ratio rule) and up to 20 of them.
    """
    report = rule_report(clean)
    rows = report.collect()
    broken = {r["rule"]: r["failures"] for r in rows if not r["passed"]}
    if not broken:
        return clean.sparkSession.createDataFrame(rows, report.schema)
    refuse(broken, clean)


def refuse(broken: dict[str, int], clean: DataFrame) -> None:
    """Raise the gate's error for these rules and their broken rows."""
    ratio_failed = "deaths_le_confirmed" in broken
    cases = sum(n for rule, n in broken.items() if rule != "deaths_le_confirmed") + ratio_failed
    sample = failure_rows(clean)
    if not ratio_failed:
        sample = sample.where(F.col("rule") != "deaths_le_confirmed")
    examples = [str(r.asDict()) for r in sample.limit(SAMPLE_SIZE).collect()]
    counts = ", ".join(f"{rule} in {n} rows" for rule, n in broken.items())
    raise DataQualityError("\n".join([f"clean table not loaded, {cases} failure cases: {counts}. Examples:", *examples]))


def _lossless(col: Column, source: T.DataType, target: str) -> Column:
    converted = col.try_cast(target)
    ok = converted.isNotNull()
    if isinstance(source, (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)):
        ok = ok & (converted.cast(source) == col)
    return col.isNull() | ok


def conform_report(df: DataFrame, contract: list[tuple[str, str]] = CLEAN_TABLE_CONTRACT) -> DataFrame:
    """Compare a table with a column contract; extra columns are allowed.

    One row per contract column: column_name, required_type, present,
    actual_type and ok (present, and every non-NULL value converts to the
    required type without loss), all from one aggregation.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    checks = {
        name: F.bool_and(_lossless(F.col(f"`{name}`"), fields[name], required))
        for name, required in contract
        if name in fields
    }
    spark = df.sparkSession
    if checks:
        agg = df.agg(*[F.coalesce(expr, F.lit(True)).alias(f"_ok_{i}") for i, expr in enumerate(checks.values())])
        ok_cols = {name: F.col(f"_ok_{i}") for i, name in enumerate(checks)}
    else:
        agg = spark.range(1)
        ok_cols = {}
    rows = []
    for name, required in contract:
        present = name in fields
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(required).alias("required_type"),
                F.lit(present).alias("present"),
                F.lit(fields[name].simpleString() if present else None).cast("string").alias("actual_type"),
                (ok_cols[name] if present else F.lit(False)).alias("ok"),
            )
        )
    return agg.select(F.inline(F.array(*rows)))


def unique_violations(df: DataFrame, model: str, column: str) -> DataFrame:
    """Number of non-NULL values of ``column`` held by more than one row."""
    dupes = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit("unique").alias("test"),
        "violations",
    )


# Columns that must not be null in each published table.
NOT_NULL = {
    "staging_daily": ["report_date", "country_region", "cumulative_confirmed", "cumulative_deaths"],
    "country_daily": ["report_date", "country_region", "cumulative_confirmed"],
    "global_daily": ["report_date"],
}
TEST_RESULTS = "model string, column_name string, test string, violations bigint"


def null_results(model: str, counts: dict[str, int]) -> list[tuple]:
    """Results of a table's not-null tests from counts named ``null_<column>``; a count not given is 0."""
    return [(model, column, "not_null", counts.get(f"null_{column}", 0)) for column in NOT_NULL[model]]


def enforce_tests(results: list[tuple]) -> None:
    """Raise ``DataQualityError`` if any test has violations."""
    detail = ", ".join(f"{model}.{column} {test}={count}" for model, column, test, count in results if count)
    if detail:
        raise DataQualityError(f"table tests failed: {detail}")
