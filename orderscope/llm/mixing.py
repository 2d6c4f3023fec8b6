"""Mixing sources of text to target weights.

The words of each source, its documents laid end to end in a pseudorandom order,
are cut into blocks of fixed length.  The mix is a row of output shards with a
fixed number of slots.  Each shard draws how many slots every source gets; a
source's slots, counted through all shards, go through a pseudorandom permutation
of its blocks, anew for each pass over them.  Joining slots and blocks by index
then gives the mix, and no source has to be sorted or sampled as a whole.

Tables that grow with the input are joined by shuffle and merge, as told by a hint:
Spark expects the slots to be few and would send them all through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.documents import parts_for, stored, text_bytes
from orderscope.llm.words import mix64, split_words

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
MOST_REPEATS = 3
_RUN_DOCUMENTS = 50_000
_MOST_SOURCES = 1_000_000


def source_targets(sizes: pd.Series, weights: list[float], most_repeats: float = MOST_REPEATS) -> np.ndarray:
    """Words to take from each source.

    All sources' words are shared out by weight.  A target stops at
    ``most_repeats`` times its source's size, and the excess goes to the others by
    weight, until no target is above: each target is its cap or level * weight,
    with one level for all, found by going through the caps in ascending order.
    """
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    cap = most_repeats * size
    total, targets = size.sum(), cap.copy()
    rest_words, rest_weight = total, weight.sum()
    order = np.argsort(cap / weight, kind="stable")
    for done, i in enumerate(order):
        level = rest_words / rest_weight
        if cap[i] >= level * weight[i]:
            targets[order[done:]] = level * weight[order[done:]]
            break
        rest_words, rest_weight = rest_words - cap[i], rest_weight - weight[i]
    return targets


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1, chosen by ``key``, at ``index``.

    A four-round Feistel network permutes the next power of four; places beyond
    n - 1 are sent through it again until they fall inside.
    """
    index, n, key = (np.array(x, np.uint64) for x in np.broadcast_arrays(index, n, key))
    half = np.ones(len(n), np.uint64)
    while np.any(small := (half + half < 64) & ((np.uint64(1) << (half + half)) < n)):
        half[small] += np.uint64(1)
    mask, todo = (np.uint64(1) << half) - np.uint64(1), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = index[todo] >> h, index[todo] & m
        for step in range(4):
            left, right = right, left ^ (mix64(right ^ mix64(k + np.uint64(step))) & m)
        index[todo] = (left << h) | right
        todo = todo[index[todo] >= n[todo]]
    return index.astype(np.int64)


def _order_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "size")


def _placed(sized: DataFrame, seed: int) -> DataFrame:
    """Adds where each document begins among its source's words.

    A source is cut into runs of bounded length by hash; a document's place is the
    length of the runs before its own and of what comes before it there, so that
    no task has to see a whole source.
    """
    runs = parts_for(sized.count(), _RUN_DOCUMENTS)
    dealt = sized.withColumn("order", _order_key(seed)).withColumn("run", F.pmod("order", F.lit(runs)))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    lengths = dealt.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
    begins = lengths.select("source_no", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("source_no", "run").orderBy("order", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(begins.hint("merge"), ["source_no", "run"])
        .withColumn("start", F.col("run_start") + F.col("before"))
    )


class Mix:
    """A drawn mix.  ``sizes``: doc_id, row, source_no, size, source_size, target of every
    document; ``pieces``: shard, slot, row, first_word, words of what the mix takes."""

    def __init__(self, sizes: DataFrame, pieces: DataFrame):
        self.sizes, self.pieces = sizes, pieces


def draw_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
) -> Mix:
    """Draws a mix as large as the input.

    Sources take the weights in turn, in code-point order with null last.  A
    document has as many words as its text (null: none); those without words
    are never taken.  Nothing is taken more than ``most_repeats`` times.  Rows that
    are equal in everything are separate documents.  ``row`` names a column that
    tells rows apart, if there is one.  The same input gives the same mix.

    One row per source is kept on the driver; more than a million is an error.
    """
    words = F.coalesce(F.regexp_count(docs[text].cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    number = docs[row] if row else F.monotonically_increasing_id()
    sized = stored(
        docs.select(docs[doc_id].alias("doc_id"), docs[source].cast("string").alias("source"), words.alias("size"), number.alias("row")),
        "mix_sizes",
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source"))
    table = by_source.limit(_MOST_SOURCES + 1).toPandas()
    if len(table) > _MOST_SOURCES:
        raise ValueError(f"more than {_MOST_SOURCES} sources; group them first")
    table["source_no"] = np.arange(len(table))
    share = [float(weights[i % len(weights)]) for i in range(len(table))]
    table["target"] = source_targets(table["source_size"], share, most_repeats)
    table["blocks"] = -(-table["source_size"] // block_words)
    spark = docs.sparkSession
    schema = "source string, source_size long, source_no long, target double, blocks long"
    rows = [(None if pd.isna(a) else a, int(b), int(c), float(d), int(e)) for a, b, c, d, e in table.itertuples(index=False)]
    sources = spark.createDataFrame(rows, schema)
    match = sized["source"].eqNullSafe(sources["source"])
    sizes = sized.join(sources, match).select("doc_id", "row", "size", "source_no", "source_size", "target")

    placed = _placed(sizes.where("size > 0"), seed)
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    cut = placed.select("source_no", "row", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    blocks = cut.select("source_no", "block", "row", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))

    slots = _slots(spark, table[table["source_size"] > 0], most_repeats, shard_slots, seed)
    return Mix(sizes, slots.hint("merge").join(blocks, ["source_no", "block"]).select("shard", "slot", "row", "first_word", "words"))


def _slots(spark, table: pd.DataFrame, most_repeats: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of all shards: shard, slot, source_no and the block each holds."""
    numbers, blocks = table["source_no"].to_numpy(np.int64), table["blocks"].to_numpy(np.int64)
    # A source's last block may be short, so its slots follow from its mean block length.
    wanted = (table["target"] / table["source_size"] * table["blocks"]).to_numpy(float)
    shards = parts_for(int(np.ceil(wanted.sum())), shard_slots) if len(table) else 0

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole expected slots are certain; the multinomial draw shares out the fractions."""
        whole = np.floor(wanted / shards).astype(np.int64)
        part = wanted / shards - whole
        for frame in frames:
            for shard in frame["id"]:
                counts = whole.copy()
                if part.sum() > 0:
                    random = np.random.default_rng([seed, int(shard)])
                    counts += random.multinomial(int(round(part.sum())), part / part.sum())
                used = np.flatnonzero(counts)
                yield pd.DataFrame(
                    {"shard": shard, "source_no": numbers[used], "blocks": blocks[used], "n": counts[used], "slot": (np.cumsum(counts) - counts)[used]}
                )

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            each = frame.loc[frame.index.repeat(frame["n"])].reset_index(drop=True)
            nth = each.groupby(["shard", "source_no"]).cumcount().to_numpy()
            index, n = each["first"].to_numpy() + nth, each["blocks"].to_numpy()
            allowed = index < most_repeats * n
            key = mix64(np.uint64(seed) + mix64(each["source_no"].to_numpy()) + (index // n).astype(np.uint64))
            each["block"] = permuted(index % n, n, key)
            each["slot"] += nth
            yield each.loc[allowed, ["shard", "slot", "source_no", "block"]]

    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = spark.range(shards).mapInPandas(draw, "shard long, source_no long, blocks long, n long, slot long")
    counted = drawn.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return counted.mapInPandas(fill, "shard long, slot long, source_no long, block long")


def mixed_amounts(mix: Mix) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and taken, the words
    that the mix takes from it with repeats."""
    taken = mix.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mix.sizes.join(taken.hint("merge"), "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as documents, with the columns of the input.

    Each pass over a document gives a row for every stretch of neighbouring words
    taken in it, so a document taken whole twice is there twice.  White space
    inside a stretch stays.  A column ``n_chars`` is brought up to date.
    """
    spark = docs.sparkSession
    numbered = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "mix_documents")
    mix = draw_mix(numbered, text=text, row="mix_row", **options)
    # The nth time that a block is taken belongs to the nth pass.
    turn = Window.partitionBy("row", "first_word").orderBy("shard", "slot")
    turns = mix.pieces.withColumn("turn", F.row_number().over(turn))
    takes = turns.groupBy(F.col("row").alias("mix_row")).agg(F.sort_array(F.collect_list(F.struct("turn", "first_word", "words"))).alias("mix_takes"))
    joined = numbered.join(takes.hint("merge"), "mix_row").drop("mix_row")
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, takes = batch.schema.get_field_index("mix_text"), batch.column(batch.schema.get_field_index("mix_takes"))
            found = split_words(batch.column(at))
            data, rows, texts = found.data.tobytes(), [], []
            for i, pieces in enumerate(takes.to_pylist()):
                first = found.bounds[i]
                stretches: list[list[int]] = []
                for piece in pieces:
                    a, b = piece["first_word"], piece["first_word"] + piece["words"]
                    if stretches and stretches[-1][0] == piece["turn"] and stretches[-1][2] == a:
                        stretches[-1][2] = b
                    else:
                        stretches.append([piece["turn"], a, b])
                for _, a, b in stretches:
                    rows.append(i)
                    texts.append(data[found.starts[first + a] : found.ends[first + b - 1]].decode("utf-8", "replace"))
            kept = pa.Table.from_batches([batch]).select(columns).take(pa.array(rows, pa.int64()))
            yield from kept.set_column(columns.index(text), text, pa.array(texts, pa.string())).to_batches()

    given = joined.withColumn("mix_text", text_bytes(joined, text))
    mixed = given.mapInArrow(cut, spark.createDataFrame([], docs.schema).schema)
    return mixed.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else mixed
