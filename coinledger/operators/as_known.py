"""Daily metrics as they stood when each day was first published.

Each day has a ledger of its own: the blocks and prices that had landed when
the day was published. Building one ledger per day would repeat the whole
work for every day. But what is known only ever grows, so a first-wins rule
(the first position of an outpoint, its first spend) changes its answer only
on days when something new lands. Every outpoint therefore gets *versions*,
each valid for a span of publishing days, almost always a single one. Spans
become signed deltas per day, as in :mod:`coinledger.operators.metrics`, and
prices have versions of the same kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.functions.dates import epoch_to_utc_day
from coinledger.operators import metrics as M
from coinledger.operators.addresses import held_by_group
from coinledger.sources.prices import valid_loads


def _published(moment: str, delay_days: int) -> Column:
    """The first day whose publication, ``delay_days`` after its end, comes after ``moment``."""
    return F.date_sub(epoch_to_utc_day(F.unix_seconds(moment)), delay_days)


def price_versions(loads: DataFrame, delay_days: int) -> DataFrame:
    """Prices as known: ``day, price_usd`` for publishing days from ``since`` to before ``until``."""
    latest = F.max(F.struct("loaded_at", "load_id", "price_usd")).alias("last")
    versions = valid_loads(loads).groupBy("day", _published("loaded_at", delay_days).alias("since")).agg(latest)
    order = Window.partitionBy("day").orderBy("since")
    return versions.select("day", "since", F.lead("since").over(order).alias("until"), F.col("last.price_usd").alias("price_usd"))


def known_blocks(blocks: DataFrame, versions: DataFrame, delay_days: int) -> DataFrame:
    """Accepted blocks with the first publishing day that has both the block and a price for its day.

    The accepted fetch of a height is the first complete one, so later fetches never replace it.
    """
    priced = versions.groupBy("day").agg(F.min("since").alias("priced"))
    known = F.greatest(_published("received_at", delay_days), F.col("priced")).alias("known")
    return blocks.join(F.broadcast(priced), "day").select(F.col("height").alias("block_height"), "day", known)


def _within(day: Column, since: Column, until: Column) -> Column:
    return (since <= day) & (until.isNull() | (day < until))


def _output_versions(raw_outputs: DataFrame, known: DataFrame) -> DataFrame:
    """Each outpoint's output among the known blocks: first position wins, for each span of publishing days."""
    spendable = raw_outputs.where(~F.col("script_type").eqNullSafe("nulldata")).join(known.drop("day"), "block_height")
    first = F.min(F.struct("block_height", "tx_index", "pos", "value_btc", F.col("block_day").alias("created_day"))).alias("first")
    landed = spendable.groupBy("txid", "vout", "known").agg(first)
    order = Window.partitionBy("txid", "vout").orderBy("known")
    return landed.select(
        F.col("txid").alias("spent_txid"),
        F.col("vout").alias("spent_vout"),
        F.min("first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("output"),
        F.col("known").alias("since"),
        F.lead("known").over(order).alias("until"),
    )


def _spend_versions(refs: DataFrame, outputs: DataFrame, known: DataFrame) -> DataFrame:
    """The first known spend of each output version, for each span of publishing days within the version's."""
    inputs = refs.select("spent_txid", "spent_vout", "block_height", "tx_index", "vin", "spent_day").join(known.drop("day"), "block_height")
    later = F.struct("output.block_height", "output.tx_index") < F.struct("block_height", "tx_index")
    start = F.greatest("known", "since")
    met = inputs.join(outputs, ["spent_txid", "spent_vout"]).where(later & (F.col("until").isNull() | (start < F.col("until"))))
    version = ["spent_txid", "spent_vout", "since"]
    first = F.min(F.struct("block_height", "tx_index", "vin", "spent_day", "output.created_day", "output.value_btc")).alias("first")
    landed = met.groupBy(*version, start.alias("start")).agg(first, F.max("until").alias("until"))
    order = Window.partitionBy(*version).orderBy("start")
    return landed.select(
        F.min("first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("spend"),
        F.col("start").alias("since"),
        F.coalesce(F.lead("start").over(order), "until").alias("until"),
    )


def _span(kind: str, day: Column, until: Column, sign: int) -> Column:
    """Deltas of an amount that counts from ``day`` to before ``until``; none when that is empty."""

    def delta(at: Column, n: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.alias("day"), F.lit(n).alias("n"))

    return F.when(until.isNull(), F.array(delta(day, sign))).when(day < until, F.array(delta(day, sign), delta(until, -sign)))


def _changes(versions: DataFrame, row: str, spans: list[Column]) -> DataFrame:
    """Deltas summed by kind, day and creation day."""
    each = versions.select(
        F.col(f"{row}.created_day").alias("created_day"),
        F.col(f"{row}.value_btc").alias("value"),
        F.explode(F.flatten(F.filter(F.array(*spans), lambda s: s.isNotNull()))).alias("delta"),
    ).select("created_day", "value", "delta.*")
    return each.groupBy("kind", "day", "created_day").agg(F.sum("n").alias("n"), F.sum(F.col("value") * F.col("n")).cast(D.COIN_SUM).alias("v"))


def ledger_changes(raw_outputs: DataFrame, refs: DataFrame, known: DataFrame) -> DataFrame:
    """All that the metrics need from the ledger: rows of ``kind, day, created_day, n, v``.

    ``held`` and ``supply`` are signed deltas of the unspent coins and of the
    supply; ``spent`` is what the ledger of a day shows as spent on that day.
    """
    outputs = _output_versions(raw_outputs, known)
    spends = _spend_versions(refs, outputs, known)
    since, until = F.col("since"), F.col("until")
    created, spent = F.col("output.created_day"), F.greatest(since, F.col("spend.spent_day"))
    made = _changes(outputs, "output", [_span(kind, F.greatest(since, created), until, 1) for kind in ("held", "supply")])
    own_day = F.when(
        _within(F.col("spend.spent_day"), since, until),
        F.array(F.struct(F.lit("spent").alias("kind"), F.col("spend.spent_day").alias("day"), F.lit(1).alias("n"))),
    )
    gone = _changes(
        spends, "spend", [_span("held", F.greatest(spent, F.col("spend.created_day")), until, -1), _span("supply", spent, until, -1), own_day]
    )
    return made.unionByName(gone)


def point_in_time_metrics(changes: DataFrame, known: DataFrame, versions: DataFrame) -> DataFrame:
    """One row of valuation metrics per day that had a block when it was published.

    ``changes`` is small (pairs of days) and read several times, so callers checkpoint it.
    """
    published = known.where(F.col("known") <= F.col("day")).select("day").distinct()
    bounds = known.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    # blocks and prices land on any day, so sums run over all days, not only those with a block
    all_days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    basis = F.broadcast(versions.select(F.col("day").alias("created_day"), "since", "until", F.col("price_usd").alias("basis")))
    as_known = _within(F.col("day"), F.col("since"), F.col("until"))

    held = held_by_group(changes.where("kind = 'held'"), "created_day", all_days)
    realized = held.join(basis, "created_day").where(as_known).groupBy("day").agg(F.sum(D.usd(F.col("held_v"), F.col("basis"))).alias("realized"))
    supply = changes.where("kind = 'supply'").groupBy("day").agg(F.sum("v").alias("v"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    supplied = all_days.join(supply, "day", "left").select("day", F.sum(F.coalesce("v", D.zero(D.COIN_SUM))).over(so_far).alias("supply"))
    age = F.greatest(F.datediff("day", "created_day"), F.lit(0))
    spent = changes.where("kind = 'spent'").join(basis, "created_day").where(as_known).groupBy("day").agg(
        F.sum("v").alias("spent_btc"),
        F.sum(D.usd(F.col("v"), F.col("basis"))).alias("spent_basis"),
        F.sum(F.col("v").cast(schemas.AMOUNT) * age).alias("cdd"),
    )
    series = published.join(supplied, "day").join(realized, "day", "left").join(spent, "day", "left").select(
        "day",
        "supply",
        F.coalesce("realized", D.zero(D.USD16)).alias("realized"),
        *[F.coalesce(F.col(c).cast(kind), D.zero(kind)).alias(c) for c, kind in (("spent_btc", D.COIN_SUM), ("spent_basis", D.USD16), ("cdd", D.COIN_SUM))],
    )
    return M.metrics_from_series(series, versions.where(as_known)).drop("updated_at")
