"""The scorecard rollup: 38 grouping sets and their seven label columns.

The sets are {month, quarter} x entity x 19 dimension sets: principal, supplier and brand
owner alone and with brand; brand alone; and each of those four with category level one, two
or three. Every set names one of the four owners, so facts are dealt out once per owner, by
market, quarter and owner. All sets of an owner, exact distinct counts included, are then
complete within a task. Where no orders or customers are counted, equal facts are added up before
that. Spark groups the few owners whose facts are too many for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.columns import month_label, quarter_label
from ..sources.storage import reuse

OWNERS = ("principal_id", "supplier_id", "brand_owner")
LEVELS = ("level_one", "level_two", "level_three")
KEY = ("entity", "time_period", "time_granularity", "division_type", "supplier_level",
       "brand_sup", "entity_key")
DIVISIONS = {"principal": "principal_id", "division": "supplier_id", "brand_owner": "brand_owner",
             "brand_name": "brand"}
# What a set groups by besides its owner, by supplier level. Brands have no set of their own level
# "supplier": for them it is the one named "brand_name".
DETAILS = {"supplier": None, "brand_name": "brand"} | {level: level for level in LEVELS}
PERIODS = {"Monthly": "month", "Quarterly": "quarter"}

Keep = Callable[[DataFrame], DataFrame] | None

ROWS_AT_ONCE = 500_000
MOST_ROWS = 2_000_000


def dimension_sets() -> list[tuple[str, ...]]:
    """The 19 dimension combinations of one time grain."""
    sets = [(o,) for o in OWNERS] + [(o, "brand") for o in OWNERS] + [("brand",)]
    sets += [(o, lv) for o in OWNERS + ("brand",) for lv in LEVELS]
    return sets


def label_time(facts: DataFrame, date_col: str) -> DataFrame:
    """Adds ``month`` (``yyyy-MM-dd`` of the first day) and ``quarter`` (``Qn-yyyy``)."""
    return (facts.withColumn("month", month_label(date_col))
            .withColumn("quarter", quarter_label(date_col)))


def _added_up(facts: DataFrame, sums: list[str], maxes: list[str]) -> DataFrame:
    """One row for all facts that no set and no distinct count tells apart."""
    return (facts.groupBy(*[c for c in facts.columns if c not in sums + maxes])
            .agg(F.count(F.lit(1)).alias("_facts"), *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxes])
            .drop("_facts"))


def _options(columns: tuple[str, ...], *options: tuple) -> Column:
    """Repeats a row for each option, with the option's values in ``columns``."""
    return F.inline(F.array(*[F.struct(*[v.alias(c) for c, v in zip(columns, o)]) for o in options]))


def _grouped_by_spark(rows: DataFrame, aggs: list[Column]) -> DataFrame:
    """Measures of rows dealt out by owner, for owners of any size."""
    name = lambda column: F.lit(None).cast("string") if column is None else F.col(column)
    sets = (rows.select("*", _options(("supplier_level", "_detail"), *[(F.lit(k), name(c)) for k, c in DETAILS.items()]))
            .where("division_type != 'brand_name' or supplier_level != 'supplier'")
            .select("*", _options(("time_granularity", "time_period"), *[(F.lit(k), name(c)) for k, c in PERIODS.items()])))
    return (sets.groupBy(*KEY[:-1], "_detail").agg(*aggs)
            .withColumn("entity_key", F.coalesce("_detail", "brand_sup")))


def _whole_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins batches sorted by ``_owner`` to tables that hold all rows of their owners."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS_AT_ONCE and held[0]["_owner"][0] != batch["_owner"][-1]:
            table = pa.Table.from_batches(held)
            whole = pc.sum(pc.not_equal(table["_owner"], batch["_owner"][-1])).as_py()
            yield table.slice(0, whole)
            held = table.slice(whole).to_batches()
            n -= whole
    if n:
        yield pa.Table.from_batches(held)


def _grouped_in_tasks(schema: pa.Schema, sums: list[str], maxes: list[str],
                      distincts: dict[str, str]) -> Callable:
    """The same measures where a task has all rows of an owner. Texts are compared by their place in a
    dictionary. ``distincts`` maps the name of a count, whose column says which rows count, to a column."""
    def roll_up(batches):
        for table in _whole_owners(batches):
            texts = {c: table[c].combine_chunks().dictionary_encode() for c in
                     {"entity", "division_type", "brand_sup", "brand", *LEVELS, *PERIODS.values(), *distincts.values()}}
            codes = {c: t.indices for c, t in texts.items()}
            values = {n: table[n] for n in sums + maxes} | {
                n: pc.if_else(table[n], codes[c], None) for n, c in distincts.items()}
            aggs = ([(n, "sum") for n in sums] + [(n, "max") for n in maxes] + [(n, "count_distinct") for n in distincts])
            for granularity, period in PERIODS.items():
                for level, detail in DETAILS.items():
                    keys = ["entity", "division_type", "brand_sup", period] + [detail] * (detail is not None)
                    rows = pa.table({f"_{k}": codes[k] for k in keys} | values)
                    if detail is None:
                        rows = rows.filter(pc.not_equal(table["division_type"], "brand_name"))
                    got = rows.group_by([f"_{k}" for k in keys]).aggregate(aggs)
                    text = lambda c: texts[c].dictionary.take(got[f"_{c}"].combine_chunks())
                    same = lambda value: pa.repeat(value, got.num_rows)
                    owner = text("brand_sup")
                    out = {"entity": text("entity"), "time_period": text(period), "time_granularity": same(granularity),
                           "division_type": text("division_type"), "supplier_level": same(level), "brand_sup": owner,
                           "entity_key": owner if detail is None else pc.coalesce(text(detail), owner)}
                    out |= {n: got[f"{n}_{how}"] for n, how in aggs}
                    yield from pa.table([out[f.name].cast(f.type) for f in schema], schema=schema).to_batches()
    return roll_up


def scorecard_rollup(facts: DataFrame, sums: dict[str, Column] | None = None,
                     maxes: dict[str, Column] | None = None,
                     distincts: dict[str, tuple[str, Column | None]] | None = None,
                     most_rows: int = MOST_ROWS, keep: Keep = None) -> DataFrame:
    """Rolls labelled facts (with ``month``, ``quarter``, ``entity`` and the dimension
    columns) up over the 38 grouping sets.

    ``sums`` and ``maxes`` map an output name to a fact expression; ``distincts`` maps an
    output name to a (column, optional condition) whose distinct non-null values are counted.
    Tasks take owners with up to ``most_rows`` facts in a quarter. ``keep`` stores the facts, which
    are read several times; without it executors keep them.
    """
    sums, maxes, distincts = sums or {}, maxes or {}, distincts or {}
    counted = {n: f"_of_{column}" for n, (column, _) in distincts.items()}
    always = F.lit(True)
    facts = facts.select(
        "entity", *PERIODS.values(), *OWNERS, "brand", *LEVELS,
        *[e.alias(n) for n, e in (sums | maxes).items()],
        *[F.coalesce(always if cond is None else cond, F.lit(False)).alias(n) for n, (_, cond) in distincts.items()],
        *[F.col(c).alias(f"_of_{c}") for c in sorted({c for c, _ in distincts.values()})])
    if {column for column, _ in distincts.values()} <= {"sku"}:
        facts = _added_up(facts, [*sums], [*maxes])
    facts = (keep or reuse)(facts)
    rows = (facts.select("*", _options(("division_type", "brand_sup"), *[(F.lit(k), F.col(c)) for k, c in DIVISIONS.items()]))
            .drop(*OWNERS).withColumn("_owner", F.xxhash64("entity", "quarter", "division_type", "brand_sup")))
    large = F.broadcast(rows.groupBy("_owner").count().where(F.col("count") > most_rows).select("_owner"))
    by_spark = _grouped_by_spark(rows.join(large, "_owner", "left_semi"), [
        *[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxes],
        *[F.count_distinct(F.when(F.col(n), F.col(c))).alias(n) for n, c in counted.items()]
    ]).select(*KEY, *sums, *maxes, *distincts)
    in_tasks = (rows.join(large, "_owner", "left_anti").repartition("_owner").sortWithinPartitions("_owner")
                .mapInArrow(_grouped_in_tasks(to_arrow_schema(by_spark.schema), [*sums], [*maxes], counted), by_spark.schema))
    return in_tasks.unionByName(by_spark)
