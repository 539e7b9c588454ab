"""Quote resolution: one trusted quote per stock and day.

The quote source may deliver a stock-day more than once.  Exact repeats collapse
to one row; a stock-day whose rows disagree in any column is rejected as a whole,
because no report should be marked to a close that might be wrong.

Resolution is one hash aggregation keyed on (stock_id, trade_date), checking
column by column that a key's rows carry a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.schemas import QUOTE_COLUMNS

QUOTE_KEY = ["stock_id", "trade_date"]
_VALUE_COLUMNS = [c for c in QUOTE_COLUMNS if c not in QUOTE_KEY]
CONFLICT_REASON = "conflicting_duplicate"


def quote_variants(quotes: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per stock-day: the row count, whether all its rows are identical, and the row.

    All rows of a key are identical exactly when every column has one value:
    its smallest and largest values agree and it is NULL in all rows or in none.
    The value columns are fixed-width, so this is a plain hash aggregation with
    map-side combining.  ``_first`` holds the row when it is consistent.
    ``extra`` adds further aggregates of the same pass, by output name.
    """
    extra = extra or {}
    n = F.count(F.lit(1))
    aggs = [n.alias("n_rows"), *[agg.alias(name) for name, agg in extra.items()]]
    for c in _VALUE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_key = quotes.groupBy(*QUOTE_KEY).agg(*aggs)
    consistent = F.lit(True)
    for c in _VALUE_COLUMNS:
        single = F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) & (
            (F.col(f"_n_{c}") == 0) | (F.col(f"_n_{c}") == F.col("n_rows"))
        )
        consistent = consistent & single
    first = F.struct(*[F.col(f"_min_{c}").alias(c) for c in _VALUE_COLUMNS])
    return per_key.select(*QUOTE_KEY, "n_rows", *extra, consistent.alias("consistent"), first.alias("_first"))


def resolve_quotes(quotes: DataFrame) -> DataFrame:
    """One row per consistent stock-day, all eleven quote columns as stored."""
    return (
        quote_variants(quotes)
        .where("consistent")
        .select(*QUOTE_KEY, "_first.*")
        .select(*QUOTE_COLUMNS)
    )


def conflicting_quote_keys(quotes: DataFrame) -> DataFrame:
    """Stock-days whose quote rows disagree."""
    return quote_variants(quotes).where(~F.col("consistent")).select(*QUOTE_KEY)


def quarantined_quotes(quotes: DataFrame) -> DataFrame:
    """Every input row of a rejected stock-day, tagged with the reason."""
    return quotes.join(conflicting_quote_keys(quotes), QUOTE_KEY, "left_semi").withColumn(
        "reason", F.lit(CONFLICT_REASON)
    )
