"""What transactions do with coins: the fees they leave, who pays whom, and where coins go."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import decimals as D
from coinledger.functions.dates import epoch_to_utc_day
from coinledger.operators.hot_keys import hot_limit, join_counted

POSITION = ["block_height", "tx_index"]
# A trace caches what each round reached on its own, and puts the rounds together when there are more.
MAX_CACHED_ROUNDS = 10


def daily_fees(transactions: DataFrame, refs: DataFrame, raw_outputs: DataFrame, spends: DataFrame, blocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Fees paid per block day, and how many transactions their inputs cover or not.

    A transaction is balanced when each of its inputs spends an output and
    their value covers its outputs. Inputs, spends and outputs become one
    stream of rows that is summed by position, so there is one shuffle and no
    join of inputs with outputs. Only the first occurrence of a transaction counts.
    """
    zero, value = D.zero(D.COIN_SUM), F.col("value_btc").cast(D.COIN_SUM)

    def rows(table: DataFrame, **columns) -> DataFrame:
        defaults = {"listed": F.lit(0), "unresolved": F.lit(0), "left": zero}
        return table.select(*POSITION, *[c.alias(name) for name, c in (defaults | columns).items()])

    parts = (
        rows(transactions.where(~F.col("is_coinbase")), listed=F.lit(1))
        .unionByName(rows(refs, unresolved=F.lit(1)))
        .unionByName(rows(spends, unresolved=F.lit(-1), left=value))
        .unionByName(rows(raw_outputs, left=-value))
    )
    balances = parts.groupBy(*POSITION).agg(*[F.sum(c).alias(c) for c in ("listed", "unresolved", "left")]).where(F.col("listed") > 0)
    balanced = (F.col("unresolved") == 0) & (F.col("left") >= 0)
    per_block = balances.groupBy(F.col("block_height").alias("height")).agg(
        F.count(F.when(balanced, 1)).alias("good"), F.count(F.when(~balanced, 1)).alias("bad"), F.sum(F.when(balanced, F.col("left"))).alias("fee")
    )
    daily = blocks.select("height", "day").join(per_block, "height", "left").groupBy("day").agg(*[F.sum(c).alias(c) for c in ("good", "bad", "fee")])
    fee = F.coalesce("fee", zero)
    spot = F.broadcast(prices.select("day", F.col("price_usd").alias("spot")))
    return daily.join(spot, "day").select(
        "day",
        F.coalesce("good", F.lit(0)).cast("long").alias("balanced_txs"),
        F.coalesce("bad", F.lit(0)).cast("long").alias("unbalanced_txs"),
        fee.cast(schemas.AMOUNT).alias("fee_btc"),
        D.usd(fee, F.col("spot")).cast(schemas.CAP).alias("fee_usd"),
    )


def entity_transfers(lifecycle: DataFrame, clusters: DataFrame) -> DataFrame:
    """The payment graph between address clusters: transactions, coins and days for each sender and receiver.

    All inputs of a transaction belong to one cluster, so the smallest input
    address stands for the sender. Outputs that go back to the sender are
    change. Addresses with very many outputs keep their rows spread over tasks.
    """
    known = lifecycle.where(F.col("address").isNotNull())
    counts = known.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    labelled = clusters.select("address", "cluster_id").join(counts, "address").checkpoint()
    limit = hot_limit(labelled.count())
    paying = known.where(F.col("spent_by_txid").isNotNull()).groupBy(F.col("spent_by_txid").alias("txid")).agg(F.min("address").alias("address"))
    senders = join_counted(paying, labelled, "address", "n", limit).select("txid", F.col("cluster_id").alias("sender_id"))
    paid = known.select("txid", "address", "value_btc", "created_day").join(senders, "txid")
    payments = join_counted(paid, labelled, "address", "n", limit).where(F.col("cluster_id") != F.col("sender_id"))
    pair = ["sender_id", F.col("cluster_id").alias("receiver_id")]
    by_transaction = payments.groupBy(*pair, "txid").agg(F.sum("value_btc").alias("value"), F.min("created_day").alias("first_day"), F.max("created_day").alias("last_day"))
    return by_transaction.groupBy("sender_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("value").cast(schemas.AMOUNT).alias("value_btc"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def large_transfers(
    transactions: DataFrame, outputs: DataFrame, spends: DataFrame, all_outputs: DataFrame, prices: DataFrame, cohorts: DataFrame, min_usd: Decimal
) -> DataFrame:
    """Ordinary ``transactions`` that move at least ``min_usd`` to others, with the cohorts on both sides.

    ``outputs`` and ``spends`` hold the rows of these transactions;
    ``all_outputs`` tells the addresses of what they spend. Change goes back to
    an address that pays and does not count. A transaction cannot move more
    than all its outputs, so only those with enough of them go through the joins.
    """
    spot = F.broadcast(prices.select("day", F.col("price_usd").alias("spot")))
    totals = outputs.groupBy("txid").agg(F.sum("value_btc").cast(schemas.AMOUNT).alias("total"))
    day = epoch_to_utc_day(F.unix_seconds("block_time")).alias("day")
    ordinary = transactions.where(~F.col("is_coinbase")).select("txid", "block_height", day).join(spot, "day").join(totals, "txid", "left")

    def worth(amount: str):
        return D.usd(F.coalesce(amount, D.zero(schemas.AMOUNT)), F.col("spot")).cast(schemas.CAP)

    large = ordinary.where(worth("total") >= F.lit(min_usd)).drop("total").checkpoint()
    spent = spends.join(large.select(F.col("txid").alias("spending_txid")), "spending_txid", "left_semi").select(
        F.col("spending_txid").alias("payer"), F.col("spent_txid").alias("txid"), F.col("spent_vout").alias("vout")
    )
    senders = spent.join(all_outputs.select("txid", "vout", "address"), ["txid", "vout"]).where(F.col("address").isNotNull())
    senders = senders.select(F.col("payer").alias("txid"), "address").distinct().checkpoint()
    moved = outputs.join(large.select("txid"), "txid", "left_semi").join(senders, ["txid", "address"], "left_anti").select("txid", "address", "value_btc").checkpoint()
    amounts = moved.groupBy("txid").agg(F.sum("value_btc").cast(schemas.AMOUNT).alias("moved_btc"))

    receivers = moved.where(F.col("address").isNotNull()).select("txid", "address").distinct()
    parties = senders.withColumn("sends", F.lit(True)).unionByName(receivers.withColumn("sends", F.lit(False))).checkpoint()
    counts = parties.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    tagged = join_counted(parties, cohorts.select("address", "cohort").join(counts, "address"), "address", "n", hot_limit(parties.count()))

    def cohorts_of(sends: bool):
        return F.sort_array(F.collect_set(F.when(F.col("sends") == sends, F.col("cohort"))))

    sides = tagged.groupBy("txid").agg(cohorts_of(True).alias("senders"), cohorts_of(False).alias("receivers"))
    none = F.array().cast("array<string>")
    return large.join(amounts, "txid", "left").join(sides, "txid", "left").select(
        "txid",
        "block_height",
        "day",
        F.coalesce("moved_btc", D.zero(schemas.AMOUNT)).alias("moved_btc"),
        worth("moved_btc").alias("value_usd"),
        F.coalesce("senders", none).alias("sender_cohorts"),
        F.coalesce("receivers", none).alias("receiver_cohorts"),
    ).where(F.col("value_usd") >= F.lit(min_usd))


def coin_trace(lifecycle: DataFrame, sources: DataFrame, path: str) -> DataFrame:
    """Every output that coins of the ``sources`` addresses have reached, with the fewest transactions in between.

    A breadth-first search over transactions: each round takes the
    transactions that spend what the last round reached. A round writes what it found to
    a folder under ``path``, so lineage stays short and a lost executor repeats one round at most. The links between
    transactions and those already reached stay cached by transaction, so a round shuffles only what it finds.
    It ends when a round finds nothing new, however long the chains are.
    """
    spark = lifecycle.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = lifecycle.join(sources.select("address").distinct().withColumn("source", F.lit(True)), "address", "left")
    outputs_path, reached_path = (os.path.join(path, name) for name in ("outputs", "reached"))
    marked = marked.select("txid", "vout", "address", "value_btc", "is_spent", "spent_by_txid", F.coalesce("source", F.lit(False)).alias("source"))
    marked.write.option("compression", "zstd").parquet(outputs_path)
    outputs = spark.read.parquet(outputs_path)
    spent = outputs.where("is_spent")

    def reached() -> DataFrame:
        return spark.read.schema("txid string, hops int").option("basePath", reached_path).parquet(reached_path)

    def kept(rows: DataFrame) -> DataFrame:
        """Cached by transaction; its joins on ``txid`` leave it where it is."""
        return rows.repartition(partitions, "txid").persist()

    # sources count as reached from the start, so links lead through other outputs only
    links = kept(spent.where("not source").select("txid", F.col("spent_by_txid").alias("next")))
    hops, rounds = 1, []
    following = spent.where("source").select(F.col("spent_by_txid").alias("txid")).distinct()
    while True:
        following.write.parquet(os.path.join(reached_path, f"hops={hops}"))
        last = kept(reached().where(F.col("hops") == hops).select("txid"))
        rounds.append(last)
        if last.count() == 0:
            break
        if len(rounds) > MAX_CACHED_ROUNDS:
            for earlier in rounds[:-1]:
                earlier.unpersist()
            rounds = [kept(reached().where(F.col("hops") < hops).select("txid")), last]
        following = links.join(last, "txid").select(F.col("next").alias("txid")).distinct()
        for earlier in rounds:
            following = following.join(earlier, "txid", "left_anti")
        hops += 1
    for cached in [links, *rounds]:
        cached.unpersist()
    starts = outputs.where("source").withColumn("hops", F.lit(0))
    later = outputs.where("not source").join(reached(), "txid")
    return starts.unionByName(later).select("txid", "vout", "address", "value_btc", F.col("hops").cast("int").alias("hops"), "is_spent")
