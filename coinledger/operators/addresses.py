"""Address-level analytics: cohorts, balances, activity and active-address counts.

Address frequencies are extremely skewed (one exchange wallet can receive a
large share of all outputs), so every operator here pre-aggregates per
``(address, day)`` or per address before it joins or shuffles by anything
else. Map-side partial aggregation then reduces a hot address to one row per
map task, and joins to the tag table happen on those reduced rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.operators import fetches as FX

UNTAGGED = "untagged"
# Standard error of an estimate: below one percent.
SKETCH_BITS = 14


def normalize_cohort(c: Column) -> Column:
    """Cohort label without surrounding white space, lower-cased; NULL when blank."""
    cleaned = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def address_cohorts(tags: DataFrame) -> DataFrame:
    """Current cohort per address: latest usable tag, ties by smallest cohort then tag source."""
    usable = tags.select(
        "address", normalize_cohort(F.col("cohort")).alias("cohort"), "tag_source", "tagged_at"
    ).where(F.col("cohort").isNotNull())
    best = F.min(
        F.struct(
            (-F.unix_micros("tagged_at")).alias("newest_first"), "cohort", "tag_source", "tagged_at"
        )
    ).alias("b")
    return usable.groupBy("address").agg(best).select(
        "address",
        F.col("b.cohort").alias("cohort"),
        F.col("b.tag_source").alias("tag_source"),
        F.col("b.tagged_at").alias("tagged_at"),
    )


def _with_cohort(per_address: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Attach the cohort of each address (``untagged`` for NULL or untagged addresses)."""
    labels = cohorts.select("address", F.col("cohort").alias("label"))
    return per_address.join(labels, "address", "left").withColumn(
        "cohort", F.coalesce(F.col("label"), F.lit(UNTAGGED))
    ).drop("label")


def _calendar_index(calendar: DataFrame) -> DataFrame:
    """Block days numbered 0.. in order (the calendar is bounded by the number of days)."""
    return calendar.select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("idx"))


def holding_deltas(lifecycle: DataFrame, value: Column, *keep: str) -> DataFrame:
    """Per-output signed deltas of holdings: enter on creation, leave on spend.

    An output spent on or before its creation day enters and leaves on its
    creation day, so it is never held. ``keep`` names further columns of the outputs.
    """
    enter = F.struct(F.col("created_day").alias("day"), F.lit(1).alias("n"), value.alias("v"))
    leave = F.struct(F.greatest("spent_day", "created_day").alias("day"), F.lit(-1).alias("n"), (-value).alias("v"))
    changes = F.when(F.col("spent_day").isNull(), F.array(enter)).otherwise(F.array(enter, leave))
    return lifecycle.select("address", *keep, F.inline(changes))


def held_by_group(deltas: DataFrame, group: str, calendar: DataFrame) -> DataFrame:
    """Per block day and group: outputs and value held, for groups holding at least one output.

    ``deltas`` has ``group, day, n, v`` pre-aggregated per day. Running sums
    run per group (groups are few and each has at most one row per day); each
    running value is then expanded over the block days until the group's
    next delta, which emits every output row exactly once without a grid of
    all groups times all days.
    """
    idx = _calendar_index(calendar)
    total_days = idx.agg(F.count(F.lit(1)).alias("d"))
    per_day = deltas.groupBy(group, "day").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    w = Window.partitionBy(group).orderBy("idx")
    running = (
        per_day.join(F.broadcast(idx), "day")
        .select(
            group,
            "idx",
            F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("held_n"),
            F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("held_v"),
            F.lead("idx").over(w).alias("next_idx"),
        )
        .where(F.col("held_n") > 0)
    )
    last = total_days.scalar()
    spans = running.select(
        group,
        "held_n",
        "held_v",
        F.explode(F.sequence(F.col("idx"), F.coalesce(F.col("next_idx"), last) - 1)).alias("idx"),
    )
    return spans.join(F.broadcast(idx), "idx").drop("idx")


def cohort_holdings(lifecycle: DataFrame, cohorts: DataFrame, calendar: DataFrame,
                    value: Column) -> DataFrame:
    """Per block day and cohort: held outputs and the summed ``value`` expression."""
    per_address = (
        holding_deltas(lifecycle, value)
        .groupBy("address", "day")
        .agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    )
    return held_by_group(_with_cohort(per_address, cohorts), "cohort", calendar)


def cohort_metrics(lifecycle: DataFrame, cohorts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cohort series: coins held at the end of each block day by each address cohort."""
    held = cohort_holdings(lifecycle, cohorts, calendar, F.col("value_btc").cast(D.COIN_SUM))
    return held.select("day", "cohort", F.col("held_v").cast(schemas.CAP).alias("value"))


def cohort_realized_cap(lifecycle: DataFrame, cohorts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Realized cap per cohort at the end of each block day."""
    held = cohort_holdings(lifecycle, cohorts, calendar, D.usd(F.col("value_btc"), F.col("cost_basis_usd")))
    return held.select(
        "day", "cohort", F.col("held_v").cast(D.USD16).cast(schemas.CAP).alias("realized_cap_usd")
    )


def cohort_flows(lifecycle: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Coins received and sent per cohort and block day (change counts on both sides)."""
    received = lifecycle.select(
        "address", F.col("created_day").alias("day"), F.col("value_btc").alias("r"),
        D.zero(schemas.AMOUNT).alias("s"),
    )
    sent = lifecycle.where(F.col("spent_day").isNotNull()).select(
        "address", F.col("spent_day").alias("day"), D.zero(schemas.AMOUNT).alias("r"),
        F.col("value_btc").alias("s"),
    )
    per_address = received.unionByName(sent).groupBy("address", "day").agg(
        F.sum("r").alias("r"), F.sum("s").alias("s")
    )
    return (
        _with_cohort(per_address, cohorts)
        .groupBy("day", "cohort")
        .agg(F.sum("r").alias("r"), F.sum("s").alias("s"))
        .select(
            "day",
            "cohort",
            F.col("r").cast(schemas.AMOUNT).alias("received_btc"),
            F.col("s").cast(schemas.AMOUNT).alias("sent_btc"),
        )
    )


def address_balances(lifecycle: DataFrame, as_of: Column) -> DataFrame:
    """Balance per non-NULL address from the outputs alive at the end of ``as_of``."""
    alive = (F.col("created_day") <= as_of) & (F.col("spent_day").isNull() | (F.col("spent_day") > as_of))
    usd = D.usd(F.col("value_btc"), F.col("cost_basis_usd"))
    per_address = lifecycle.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count(F.when(alive, F.lit(1))).alias("utxo_count"),
        F.sum(F.when(alive, F.col("value_btc"))).alias("balance"),
        F.sum(F.when(alive, usd)).alias("realized"),
        F.min("created_day").alias("first_seen_day"),
    )
    return per_address.where(F.col("utxo_count") > 0).select(
        "address",
        F.col("utxo_count").cast("bigint").alias("utxo_count"),
        F.col("balance").cast(schemas.AMOUNT).alias("balance_btc"),
        F.col("realized").cast(D.USD16).cast(schemas.CAP).alias("realized_value_usd"),
        "first_seen_day",
    )


# Lower bounds of the balance bands: the powers of ten that an amount can reach.
BALANCE_BANDS = [Decimal(10) ** k for k in range(-8, 16)]


def balance_bands(lifecycle: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per block day and balance band: how many addresses are in it and what they hold.

    An address moves between bands only on days when its balance changes. Each
    move is a pair of deltas, so addresses that rest cost nothing on later days.
    """
    known = lifecycle.where(F.col("address").isNotNull())
    per_day = holding_deltas(known, F.col("value_btc")).groupBy("address", "day").agg(F.sum("v").alias("v"))
    order = Window.partitionBy("address").orderBy("day")
    after = F.sum("v").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(schemas.AMOUNT)
    balances = per_day.select("day", after.alias("after"), (after - F.col("v")).cast(schemas.AMOUNT).alias("before"))

    def place(balance: str, sign: int) -> Column:
        # the number of digits of the balance in its smallest unit tells the power of ten
        digits = F.length((F.col(balance) * F.lit(Decimal(10) ** 8)).cast("decimal(24,0)").cast("string"))
        band = F.when(F.col(balance) > 0, F.get(F.array(*[F.lit(b).cast(schemas.AMOUNT) for b in BALANCE_BANDS]), digits - 1))
        return F.struct(band.alias("band_btc"), F.lit(sign).alias("n"), (F.col(balance) * F.lit(sign)).cast(schemas.AMOUNT).alias("v"))

    moves = balances.select("day", F.inline(F.array(place("after", 1), place("before", -1)))).where(F.col("band_btc").isNotNull())
    return held_by_group(moves, "band_btc", calendar).select(
        "day", "band_btc", F.col("held_n").cast("bigint").alias("addresses"), F.col("held_v").cast(schemas.AMOUNT).alias("balance_btc")
    )


TOP_ADDRESSES = 100


def top_addresses(balances: DataFrame, cohorts: DataFrame, k: int = TOP_ADDRESSES) -> DataFrame:
    """The ``k`` richest addresses, ties by address in binary order, with their cohort.

    The limit is the report itself; Spark computes it as a per-partition top-k
    followed by a merge of ``k`` rows per partition.
    """
    order = [F.col("balance_btc").desc(), F.col("address").asc()]
    top = balances.orderBy(*order).limit(k)
    labelled = top.join(cohorts.select("address", "cohort"), "address", "left")
    return labelled.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "address",
        "balance_btc",
        "utxo_count",
        "cohort",
    )


def address_activity_daily(lifecycle: DataFrame) -> DataFrame:
    """Per address and day: outputs and coins received, and outputs and coins spent."""
    with_address = lifecycle.where(F.col("address").isNotNull())
    zero = D.zero(schemas.AMOUNT)
    received = with_address.select(
        "address", F.col("created_day").alias("day"), F.lit(1).alias("ro"), F.col("value_btc").alias("rv"),
        F.lit(0).alias("so"), zero.alias("sv"),
    )
    spent = with_address.where(F.col("spent_day").isNotNull()).select(
        "address", F.col("spent_day").alias("day"), F.lit(0).alias("ro"), zero.alias("rv"),
        F.lit(1).alias("so"), F.col("value_btc").alias("sv"),
    )
    return received.unionByName(spent).groupBy("address", "day").agg(
        F.sum("ro").cast("bigint").alias("outputs_received"),
        F.sum("rv").cast(schemas.AMOUNT).alias("received_btc"),
        F.sum("so").cast("bigint").alias("outputs_spent"),
        F.sum("sv").cast(schemas.AMOUNT).alias("sent_btc"),
    )


def _address_roles(lifecycle: DataFrame) -> DataFrame:
    with_address = lifecycle.where(F.col("address").isNotNull())
    received = with_address.select(F.col("created_day").alias("day"), "address", F.lit(True).alias("recv"))
    sent = with_address.where(F.col("spent_day").isNotNull()).select(
        F.col("spent_day").alias("day"), "address", F.lit(False).alias("recv")
    )
    return received.unionByName(sent)


def active_addresses_daily(lifecycle: DataFrame, calendar: DataFrame) -> DataFrame:
    """Exact distinct receiving, sending and active addresses per block day."""
    per_pair = _address_roles(lifecycle).groupBy("day", "address").agg(
        F.max(F.col("recv").cast("int")).alias("r"), F.max((~F.col("recv")).cast("int")).alias("s")
    )
    per_day = per_pair.groupBy("day").agg(
        F.sum("r").alias("receiving"), F.sum("s").alias("sending"), F.count(F.lit(1)).alias("active")
    )
    return calendar.select("day").join(per_day, "day", "left").select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("receiving", "sending", "active")],
    )


def approx_active_addresses(lifecycle: DataFrame, calendar: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct receiving, sending and active addresses per block day, estimated with theta sketches.

    One pass, no exact deduplication shuffle: each day keeps a sketch of at
    most ``2 ** sketch_bits`` hashes per measure. Days with fewer addresses
    are counted exactly.
    """

    def estimate(address: Column) -> Column:
        return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(address, sketch_bits)))

    per_day = _address_roles(lifecycle).groupBy("day").agg(
        estimate(F.when(F.col("recv"), F.col("address"))).alias("receiving"),
        estimate(F.when(~F.col("recv"), F.col("address"))).alias("sending"),
        estimate(F.col("address")).alias("active"),
    )
    return calendar.select("day").join(per_day, "day", "left").select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("receiving", "sending", "active")],
    )


def approx_balance_quantiles(balances: DataFrame) -> DataFrame:
    """Approximate quantiles of address balances.

    The sketch works on doubles, so balances go in as whole 10^-8 units
    (exact in a double below 2^53, far above the coin supply) and come back
    as exact decimals.
    """
    units = (F.col("balance_btc") * F.lit(Decimal(100000000))).cast("bigint")
    q = FX.approx_quantiles(balances, units, "units")
    return q.select(
        "q",
        (F.col("units").cast("decimal(20,0)") * F.lit(Decimal("0.00000001"))).cast(schemas.AMOUNT).alias(
            "balance_btc"
        ),
    )
