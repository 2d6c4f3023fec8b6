"""The corpus operators on small made-up rows, against brute force and exact round trips.

All texts here are made up for the tests.
"""

import collections
import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.llm import language_model, mixing, packing, rules, search, token_counts, token_shards, url_filter
from orderscope.llm.components import connected_components
from orderscope.llm.near_duplicates import near_duplicates, one_of_each_group
from orderscope.llm.queries import default_tokenizer
from orderscope.llm.repeated_spans import remove_repeated_spans, without_repeats
from orderscope.llm.tokens import WordEncoder
from orderscope.session import scratch_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, size string, node string, row string"
rng = random.Random(7)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(300)]


def prose(n):
    words = [rng.choice(VOCABULARY) + rng.choice(["", "", "", "", ".", ",", "\n"]) for _ in range(n)]
    return " ".join(words)


def edited(text, share):
    return " ".join(w if rng.random() > share else rng.choice(VOCABULARY) for w in text.split(" "))


@pytest.fixture(scope="module")
def rows():
    base = prose(200)
    texts = [prose(rng.randint(1, 120)) for _ in range(30)] + [base, base] + [edited(base, s) for s in (0.01, 0.02, 0.03, 0.04, 0.05) * 4]
    texts += [None, "", "  \n\t ", "one", "One", "four words are here", "É é x \x85 y\x1cz", prose(9000), "x" * 40_000, "a b c a b c a b c"]
    texts += ["<|endoftext|> it's 12,5% #*$ || <b>", "Same line\nSame line\nother", "THE Cat sat. the cat SAT on mats"]
    # Column names that the operators use inside must not disturb them.
    found = [(i, t, [None, "a", "b", "ç"][i % 4], len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return found + [found[3], found[31]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(default_tokenizer())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_quality_measures(docs, rows, empty):
    got = {r.doc_id: r for r in rules.judge_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        m = got[doc_id].measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (m.n_symbols, m.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert ("n_words" in got[doc_id].broken) == (len(words) < 50)
    assert rules.judge_quality(empty).count() == 0


def shingles(text):
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs, rows, empty):
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), find(d)) for d, s in sets.items()}
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == sorted({find(d) for d in sets})
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)}


def test_repeated_passages_are_cut_once(spark, empty):
    passage = ". ".join(" ".join(rng.choices(VOCABULARY, k=9)) for _ in range(7)) + "."
    own = [". ".join(" ".join(rng.choices(VOCABULARY, k=8)) for _ in range(6)) for _ in range(5)]
    texts = [own[0], f"{own[1]}. {passage} {own[2]}", f"{own[3]} {passage}", passage, None, "", own[4] + "\n" + own[4]]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r for r in remove_repeated_spans(docs).collect()}
    assert [got[i].text for i in (0, 1, 4, 5)] == [texts[i] for i in (0, 1, 4, 5)]
    # The passage began in the middle of a sentence here, so a few of its words may stay.
    assert got[2].text.startswith(own[3][:40]) and len(got[2].text) < len(own[3]) + len(passage) / 4
    assert got[3].text == "" and got[6].text.split() == own[4].split()
    kept = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert 3 not in kept and kept[1].n_chars == len(texts[1])
    assert remove_repeated_spans(empty).count() == 0


def test_no_passage_of_fifty_words_is_missed(spark):
    rows = []
    for i in range(400):
        passage = " ".join(rng.choice(VOCABULARY) + (rng.choice(["", "", "", "", "", ".", ","]) if i % 2 else "") for _ in range(50))
        # In the middle of a sentence, of different length in each text.
        for k in (0, 1):
            ends = [" ".join(rng.choices(VOCABULARY, k=rng.randint(0, 20))) for _ in range(2)]
            rows.append((k * 1000 + i, f"{ends[0]} {passage} {ends[1]}"))
    got = {r.doc_id: r.text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    cut = [len(text.split()) - len(got[i].split()) for i, text in rows]
    assert all(n == 0 if i < 1000 else 25 <= n <= 50 for n, (i, _) in zip(cut, rows, strict=True))


def test_token_shards_round_trip(spark, docs, rows, empty, tokenizer):
    with_null = docs.union(docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    folder = scratch_dir(spark, "shards")
    shards = token_shards.write_token_shards(with_null, folder, default_tokenizer(), shard_ids=5000).collect()
    read = sorted(token_shards.read_token_shards(spark, folder).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in read]
    assert keys == [None, *sorted(r[0] for r in rows)] and len(shards) > 1
    texts, start = {r[0]: r[1] for r in rows} | {None: rows[0][1]}, 0
    for r in read:
        ids = [*ids_of(tokenizer, texts[r.doc_id]), 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    opened = [token_shards.TokenShard(s.path) for s in shards]
    for key in texts.keys() - {None}:
        hits = [h.tolist() for s in opened if (h := s.lookup(key)) is not None]
        assert hits and all(h == [*ids_of(tokenizer, texts[key]), 1] for h in hits)
    assert all(s.lookup(10**9) is None for s in opened)
    nothing = scratch_dir(spark, "shards")
    token_shards.write_token_shards(empty, nothing, default_tokenizer())
    assert token_shards.read_token_shards(spark, nothing).count() == 0


def test_token_counts(docs, rows, empty, tokenizer):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, default_tokenizer(), chunk_chars=2000, overlap_chars=50).collect()}
    for doc_id, text, *_ in rows:
        n = len(ids_of(tokenizer, text))
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens, got[doc_id].over_limit) == (len((text or "").encode()), n, n > 2048)
    long = " ".join(["word", "y" * 700, "it's", "z" * 90] * 30)
    for chunk, overlap in ((100, 3), (1000, 20), (5000, 4999)):
        assert token_counts.count_in_chunks(long, tokenizer, chunk, overlap) == len(ids_of(tokenizer, long))
    assert token_counts.count_tokens(empty, default_tokenizer()).count() == 0


def test_word_forms_share_work_but_not_ids(tokenizer):
    pieces = ["a", "B", "s", "'", "'S", ".", ",", "!", "<", ">", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "É", "×", "ß", "İ", "J", "\u030c"]
    pieces += ["\u0307", "\u0301", "…", "9", "²", "K", "漢", "\u200b", "\x85", "\x1c", "\u2028", " ", "\n", "ª"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 7))) for _ in range(20_000)]
    encoder = WordEncoder(default_tokenizer())
    got = [ids.tolist() for ids in encoder.encode_all([t.encode() for t in texts])]
    assert got == [ids_of(tokenizer, t) for t in texts]


def test_words_of_small_letters_skip_the_steps_before_the_vocabulary(tokenizer):
    encoder, asked = WordEncoder(default_tokenizer()), []

    class Recorded:
        model = encoder.tokenizer.model

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorded()
    letters = "abcdefghijklmnopqrstuvwxyzßàáâäæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(5000)]
    texts = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)] + [" \n", "÷ 7 Été"]
    assert [ids.tolist() for ids in encoder.encode_all([t.encode() for t in texts])] == [ids_of(tokenizer, t) for t in texts]
    assert sorted(asked) == ["", "7", "Été", "÷"]


def test_best_fit_equals_plain_search():
    sizes, room, want = np.array([rng.randint(1, 50) for _ in range(400)]), [], {}
    for i in np.argsort(-sizes, kind="stable"):
        fits = [r for r in room if r >= sizes[i]]
        want[i] = min(fits, default=50)
        if fits:
            room.remove(min(fits))
        room.append(want[i] - sizes[i])
    sequence, offset = packing.best_fit_decreasing(sizes, 50)
    assert all(50 - offset[i] == want[i] for i in range(len(sizes))) and sequence.max() + 1 == len(room)


def test_packing(docs, rows, empty, tokenizer):
    got = packing.pack_documents(docs, default_tokenizer(), capacity=256, group_pieces=60).collect()
    assert sum(r.length for r in got) == sum(len(ids_of(tokenizer, r[1])) + 1 for r in rows)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_mix(docs, rows, empty):
    got = mixing.mixed_amounts(mixing.draw_mix(docs, block_words=8)).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    targets = {(r.source_size, r.target) for r in got}
    taken = collections.Counter()
    for r in got:
        taken[r.source_size, r.target] += r.taken
    assert math.isclose(sum(t for _, t in targets), sum(s for s, _ in targets))
    assert all(abs(taken[k] - k[1]) <= 3 * 8 + 1 for k in targets)
    words = sum(len(WORD.findall(r.text)) for r in mixing.mixed_documents(docs, block_words=8).collect())
    assert abs(words - sum(s for s, _ in targets)) <= 100
    assert mixing.mixed_amounts(mixing.draw_mix(empty)).count() == mixing.mixed_documents(empty).count() == 0


def test_targets_stop_at_their_caps():
    assert mixing.source_targets([10, 100, 0], [3, 1, 2]).tolist() == [30, 80, 0]
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, np.uint64(3)).tolist()) == list(range(n))


def test_search_equals_brute_force(docs, rows, empty):
    bags = [(r[0], collections.Counter(w.lower() for w in (r[1] or "").encode().split())) for r in rows]
    n, mean = len(bags), sum(sum(b.values()) for _, b in bags) / len(bags)
    having = collections.Counter(t for _, b in bags for t in b)
    queries = docs.where("doc_id % 5 = 0").select(F.col("doc_id").alias("query_id"), "text")
    got = collections.defaultdict(list)
    for r in search.search_documents(docs, queries, k=4, query_words=3000).collect():
        got[r.query_id].append((r.rank, r.doc_id, r.score))
    for query, bag in dict(bags).items():
        if query % 5:
            continue
        scores = []
        for doc_id, other in bags:
            norm = 1.2 * (0.25 + 0.75 * sum(other.values()) / mean)
            score = sum(q * math.log(1 + (n - having[t] + 0.5) / (having[t] + 0.5)) * other[t] * 2.2 / (other[t] + norm) for t, q in bag.items() if t in other)
            if score > 0:
                scores.append((-score, doc_id))
        assert np.allclose([s for *_, s in sorted(got[query])], [-s for s, _ in sorted(scores)[:4]], atol=1e-5)
    assert search.search_documents(empty, queries).count() == 0


def test_search_reads_documents_as_often_for_many_blocks_of_queries(spark, docs):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    given = docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, text string")
    queries = docs.where("doc_id % 5 = 0").select(F.col("doc_id").alias("query_id"), "text")
    found, reads = [], []
    for query_words in (100, 1_000_000):
        before = read.value
        hits = search.search_documents(given, queries, k=4, query_words=query_words)
        found.append(sorted(map(tuple, hits.collect())))
        reads.append(read.value - before)
    assert found[0] == found[1]
    assert reads[0] == reads[1]


def test_a_shard_is_indexed_without_copies_of_all_its_postings():
    made = np.random.default_rng(3)
    tracemalloc.start()
    try:
        postings = [(np.arange(50_000, dtype=np.int32) % 16_384, np.sort(made.integers(0, 5000, 50_000, np.int32)), made.random(50_000)) for _ in range(12)]
        want = sum(weight[term == 7].sum() for _, term, weight in postings)
        shard = search.ShardIndex(postings, 16_384, 5000)
        assert tracemalloc.get_traced_memory()[1] < 40 * 600_000
    finally:
        tracemalloc.stop()
    assert math.isclose(shard.rare_scores(np.array([7]), np.array([1])).sum(), want)


def _encoded(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "number long, body string").coalesce(2)
    return language_model.encode_documents(docs, default_tokenizer(), "number", "body")


def test_language_model_prefers_text_in_order(spark, docs, rows, empty):
    line = "the cat sat on the mat and the dog lay by the door while rain fell on the roof".split()
    texts = _encoded(spark, [" ".join(line[i % 5 :] * 5) for i in range(300)] + [None, " "])
    model = language_model.train_language_model(texts, default_tokenizer(), passes=3, batch_tokens=512)
    shuffled = _encoded(spark, [" ".join(rng.sample(line * 5, len(line) * 5)) for i in range(20)])
    bad = language_model.score_documents(shuffled, model).collect()
    good = language_model.score_documents(texts, model).collect()
    assert max(r.mean_log_likelihood for r in bad) < min(r.mean_log_likelihood for r in good if r.n_tokens)
    assert [(r.log_likelihood, r.mean_log_likelihood) for r in good if not r.n_tokens] == [(0, None)] * 2
    # Very long, repeated and odd rows each have a result.
    odd = language_model.score_documents(language_model.encode_documents(docs, default_tokenizer()), model)
    assert sorted(r.doc_id for r in odd.collect()) == sorted(r[0] for r in rows)
    none = language_model.encode_documents(empty, default_tokenizer())
    assert language_model.score_documents(none, language_model.train_language_model(none, default_tokenizer())).count() == 0


def test_language_model_scores_equal_plain_sums(spark, tokenizer):
    texts = [prose(n) for n in (1, 2, 30, 9000)] + ["", prose(50)]
    encoded = _encoded(spark, texts)
    model = language_model.train_language_model(encoded, default_tokenizer())
    edge, hidden, rows = model.vocabulary.edge, language_model.HIDDEN, model.rows.astype(float)
    network = language_model.WindowNetwork(model.vocabulary, model.rows)
    turns = rows[network.turns :, :hidden].reshape(-1, hidden, hidden)
    starts = model.vocabulary.starts

    def share(layer, first, last, chosen):
        scores = rows[first:last, :hidden] @ layer + rows[first:last, hidden]
        return scores[chosen] - np.log(np.exp(scores).sum())

    got = {r.doc_id: r for r in language_model.score_documents(encoded, model).collect()}
    for i in (0, 1, 2, 4, 5):
        ids, want = [edge, edge, *ids_of(tokenizer, texts[i]), edge, edge], 0
        for at in range(2, len(ids) - 2):
            layer = np.tanh(sum(rows[ids[at + o], :hidden] @ turn for o, turn in zip((-2, -1, 1, 2), turns, strict=True)))
            group, rank = int(model.vocabulary.group[ids[at]]), model.vocabulary.rank[ids[at]]
            want += share(layer, network.groups, network.turns, group)
            want += share(layer, network.tokens + starts[group], network.tokens + starts[group + 1], rank - starts[group])
        assert got[i].n_tokens == len(ids) - 4 and math.isclose(got[i].log_likelihood, want, rel_tol=1e-4, abs_tol=1e-9)


def test_urls(spark):
    model = url_filter.train_url_classifier(url_filter.built_in_labels(spark))
    cases = {
        "https://A.Example.ORG/es/4": ("a.example.org", "/es/4", "example.org/es/", "block"),
        "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/a#b": ("x.com", "/de/a", "com/de/", "block"),
        "http://garden-books.net?u=://y.org/": ("garden-books.net", "", None, "allow"),
        "http://cheap-casino-pills.net/en/2": ("cheap-casino-pills.net", "/en/2", None, "block"),
        "no scheme.org/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    for r, want in zip(sorted(url_filter.judge_urls(pages, model).collect()), cases.values(), strict=True):
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ((want[3],) if want[3] else ("allow", "block"))
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_url_classifier_on_held_out_urls(spark):
    labelled = url_filter.built_in_labels(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(4)))
    right = []
    for fold in range(4):
        model = url_filter.train_url_classifier(labelled.where(F.col("fold") != fold))
        held = labelled.where(F.col("fold") == fold).select(F.col("verdict").alias("page_id"), "url")
        right += [r.page_id == r.verdict for r in url_filter.judge_urls(held, model, rules=()).collect()]
    # Every address has a host of its own, so these hosts are new to the model.
    assert np.mean(right) > 0.8


def test_pipeline_stages(spark, tables_dir):
    import corpus_pipeline

    assert os.path.exists(tables_dir)
    packed = corpus_pipeline.run(spark, tables_dir)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert packed.count() > 0


def test_mix_sends_no_growing_table_to_every_task(docs):
    plan = mixing.mixed_amounts(mixing.draw_mix(docs))._jdf.queryExecution().executedPlan().toString()
    copied = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in copied if "block#" in line or "row#" in line or "run#" in line]
