"""Products that many customers buy together or one after the other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.copurchase import customer_baskets
from orderscope.schema import SENTINEL_ID
from orderscope.session import shared_dir

LEAST_CUSTOMERS = 10


def _least_support(customers: int, one_in: int) -> tuple[int, float]:
    """The fewest customers that make a pattern frequent, and a share just below it, as the
    miners round a share of all customers up."""
    least = max(LEAST_CUSTOMERS, -(-customers // one_in))
    return least, min(1.0, (least - 0.5) / max(1, customers))


def _wider_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more product whose subsets are all among ``sets``."""
    known, wider = set(sets), []
    for begin, alike in groupby(sorted(sets), lambda s: s[:-1]):
        for a, b in combinations([s[-1] for s in alike], 2):
            new = (*begin, a, b)
            if all(new[:i] + new[i + 1 :] in known for i in range(len(begin))):
                wider.append(new)
    return wider


def _count_owners(baskets: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """(number, freq): how many baskets hold all of each set, by its place in ``sets``.
    A batch of baskets is a row of bits for each product."""
    ids, places = np.unique(np.array(sets, np.int64), return_inverse=True)
    places = places.reshape(len(sets), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places), np.int64)
        for batch in batches:
            products = batch.column(0)
            basket = np.repeat(np.arange(len(products)), pc.list_value_length(products).to_numpy(zero_copy_only=False))
            product = products.flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(ids, product), len(ids) - 1)
            known = ids[at] == product
            owned = np.zeros((len(ids), len(products)), bool)
            owned[at[known], basket[known]] = True
            bits = np.packbits(owned, axis=1)
            for a in range(0, len(places), 1024):
                both = np.bitwise_and.reduce(bits[places[a : a + 1024]], axis=1)
                total[a : a + 1024] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(places))), pa.array(total)], ["number", "freq"])

    return baskets.select("products").mapInArrow(count, "number long, freq long").groupBy("number").agg(F.sum("freq").alias("freq"))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, freq): every set of products that at least ``least`` baskets hold, ids ascending.

    Sets grow by one product at a time, and each size is counted in one pass over the
    baskets.  The driver keeps the frequent sets; with ``least`` a share of all baskets,
    their number depends on what customers choose, not on how many customers there are."""
    alone = baskets.select(F.explode("products").alias("id")).groupBy("id").agg(F.count("*").alias("freq"))
    level = {(r.id,): r.freq for r in alone.where(F.col("freq") >= least).collect()}
    found = dict(level)
    while sets := _wider_sets(list(level)):
        counted = _count_owners(baskets, sets).where(F.col("freq") >= least).collect()
        level = {sets[r.number]: r.freq for r in counted}
        found |= level
    return baskets.sparkSession.createDataFrame([(list(s), n) for s, n in found.items()], "items array<long>, freq long")


def product_bundles(orders: DataFrame, one_in: int = 10, least_size: int = 3) -> DataFrame:
    """(products, size, customers, lift): sets of at least ``least_size`` products that at least
    one in ``one_in`` customers, and ten, own.  ``lift`` compares that number with what it would
    be if customers chose each product on its own."""
    shared_dir(orders.sparkSession)
    baskets = customer_baskets(orders).checkpoint()
    n = baskets.count()
    found = frequent_sets(baskets, _least_support(n, one_in)[0])
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share"))
    sets = found.where(F.size("items") >= least_size)
    by_chance = (
        sets.select("items", "freq", F.explode("items").alias("item"))
        .join(alone, "item")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("chance"))
    )
    return by_chance.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
        F.size("items").alias("size"),
        F.col("freq").alias("customers"),
        (F.col("freq") / n / F.col("chance")).alias("lift"),
    )


def next_product_sequences(orders: DataFrame, one_in: int = 5) -> DataFrame:
    """(sequence, length, customers, follow_rate): products that at least one in ``one_in``
    customers, and ten, ordered one after the other, each strictly later than the one before.
    ``follow_rate`` is the share of those who ordered all but the last that went on to it."""
    known = orders.where((F.col("customer_id") != SENTINEL_ID) & (F.col("product_id") != SENTINEL_ID) & F.col("datetime").isNotNull())
    moments = known.groupBy("customer_id", "datetime").agg(F.collect_set("product_id").alias("products"))
    history = moments.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("datetime", "products"))).alias("moments"))
    history = history.select(F.col("moments.products").alias("sequence"))
    n = history.count()
    least, share = _least_support(n, one_in)
    miner = PrefixSpan(minSupport=share, maxPatternLength=1000, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(history).where(F.col("freq") >= least)
    # Products of one moment do not follow each other.
    found = found.where(F.forall("sequence", lambda moment: F.size(moment) == 1)).select(F.flatten("sequence").alias("ids"), "freq").cache()
    beginnings = found.select(F.col("ids").alias("begin"), F.col("freq").alias("begun"))
    longer = found.where(F.size("ids") >= 2).withColumn("begin", F.expr("slice(ids, 1, size(ids) - 1)"))
    return longer.join(beginnings, "begin").select(
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("sequence"),
        F.size("ids").alias("length"),
        F.col("freq").alias("customers"),
        (F.col("freq") / F.col("begun")).alias("follow_rate"),
    )
