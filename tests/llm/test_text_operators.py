"""Brute-force tests of the text operators on small made-up rows with nulls, copies and clashing columns."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from duetto.llm import byte_repeats, exact_dedup, language, mixing, near_dedup, packing, quality, token_counts
from duetto.llm import vector_search, word_repeats

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, name string, cls string"


def _made_up_texts():
    """Invented documents: random words, exact and near copies, a shared passage, a periodic text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=90))
    texts += [texts[3], texts[3].upper(), texts[3].replace(" ", "\n "), f"x {passage} y", f"{passage} z", passage]
    for i in range(20):
        parts = texts[5].split()
        parts[rng.randrange(len(parts))] = f"new{i}"
        texts.append(" ".join(parts))
    return texts + [None, None, "", " \n", "a", "a b c", "A b c", "ab " * 500, "q" * 1500, "x" * 64, "x" * 65]


@pytest.fixture(scope="module")
def rows():
    texts = _made_up_texts()
    rows = [(i, t, "en", [None, "a", "b", "b"][i % 4], len(t or ""), "s", "n", "c") for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, "no id here", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_exact_groups(docs, empty, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    want = Counter()
    for text, members in groups.items():
        for _, _, doc_id in members:
            want[doc_id, min(members)[2], len(members), hashlib.sha256(text.encode()).hexdigest()] += 1
    found = exact_dedup.exact_groups(docs)
    assert _counted(found, "doc_id", "keep_id", "group_size", "text_sha256") == want
    assert found.filter("kept").count() == len(groups)
    assert exact_dedup.keep_one_copy(docs).count() == len(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_near_duplicates(docs, empty, rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                component = [component[j] if c == component[i] else c for c in component]
    lowest = {}
    for c, (doc_id, *_) in zip(component, rows):
        lowest[c] = min((x for x in (lowest.get(c), doc_id) if x is not None), default=None)
    want = Counter((r[0], len(s), lowest[c] if s else r[0]) for r, s, c in zip(rows, sets, component))
    assert _counted(near_dedup.near_duplicates(docs), "doc_id", "n_shingles", "component_id") == want
    assert near_dedup.near_duplicates(empty).count() == 0


def test_linked_sets_share_a_block():
    """Pairs with the most differences that a link allows; none may go unseen."""
    rng = np.random.default_rng(1)
    for _ in range(3000):
        small = int(np.exp(rng.uniform(np.log(4), np.log(2000))))
        large = small + int(rng.integers(0, small // 4 + 1))
        common = -(-4 * (small + large) // 9)
        if common <= small:
            both = rng.integers(0, 2**64, small + large - common, dtype=np.uint64, endpoint=False)
            a, b = np.sort(both[:small]), np.sort(both[small - common :])
            shared = np.intersect1d(near_dedup.block_keys(a), near_dedup.block_keys(b))
            assert len(shared)
            shared = np.asarray(near_dedup._short(shared))
            assert near_dedup.may_link_by(a, shared) and near_dedup.may_link_by(b, shared)


def test_sets_that_share_a_passage_only_are_not_taken_apart():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 2**64, 50, dtype=np.uint64, endpoint=False)
    sets = [np.sort(np.append(passage, rng.integers(0, 2**64, 150, dtype=np.uint64, endpoint=False))) for _ in range(200)]
    keys = [np.asarray(near_dedup._short(near_dedup.block_keys(x))) for x in sets]
    held = Counter(np.concatenate([np.unique(x) for x in keys]).tolist())
    shared = [[k for k in set(x.tolist()) if held[k] > 1] for x in keys]
    arrays = [pa.array(range(200)), pa.array([x.tobytes() for x in sets]), pa.array(shared, pa.list_(pa.int64()))]
    batch = pa.record_batch(arrays, ["cls", "shingles", "keys"])
    assert sum(map(bool, shared)) > 150
    assert sum(map(len, near_dedup._open_sets(iter([batch])))) < 50


@pytest.mark.parametrize("kind", ["words", "bytes"])
def test_repeats_are_removed(docs, empty, rows, kind):
    width = 35 if kind == "words" else 400
    items = [re.findall(WORD, t or "") if kind == "words" else list((t or "").encode()) for _, t, *_ in rows]
    seen = Counter(tuple(x[i : i + width]) for x in items for i in range(len(x) - width + 1))
    want = Counter()
    for (doc_id, *_), x in zip(rows, items):
        gone = [False] * len(x)
        for i in range(len(x) - width + 1):
            if seen[tuple(x[i : i + width])] > 1:
                gone[i : i + width] = [True] * width
        kept = [y for y, g in zip(x, gone) if not g]
        left = " ".join(kept).encode() if kind == "words" else bytes(kept)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        extra = () if kind == "words" else (spans,)
        want[doc_id, len(x), sum(gone), *extra, hashlib.sha256(left).hexdigest()] += 1
    remove = word_repeats.remove_repeated_words if kind == "words" else byte_repeats.remove_repeated_bytes
    assert _counted(remove(docs), "*") == want
    assert remove(empty).count() == 0


def test_common_passages_are_not_gathered_in_one_task(spark, monkeypatch):
    # Invented documents: one passage between different random letters, and a text of one letter.
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(420)
    texts = [letters(350) + passage[: rng.choice([150, 399, 420])] + letters(350) for _ in range(60)] + ["a" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    want = {}
    for doc_id, text in enumerate(texts):
        gone = {j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        want[doc_id] = hashlib.sha256("".join(c for j, c in enumerate(text) if j not in gone).encode()).hexdigest()

    def bounded(batches, sort=byte_repeats._sort_ranges):
        batches = list(batches)
        places = Counter(anchor for batch in batches for anchor in batch.column(1).to_pylist())
        assert max(places.values(), default=0) <= 20
        return sort(iter(batches))

    monkeypatch.setattr(byte_repeats, "CROWD", 20, raising=False)
    monkeypatch.setattr(byte_repeats, "_sort_ranges", bounded)
    found = {r.doc_id: r.kept_sha256 for r in byte_repeats.remove_repeated_bytes(docs).collect()}
    assert found == want


def test_blocks_of_common_passages_are_counted_once(spark, monkeypatch):
    """Invented documents: copies of one text, and texts that share a passage too short to be removed."""
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    copied, passage = letters(900), letters(300)
    texts = [copied] * 40 + [letters(400) + passage + letters(400) for _ in range(40)]
    made = {}

    def counted(df, name, save=byte_repeats.saved):
        df = save(df, name)
        made[name] = df.count()
        return df

    monkeypatch.setattr(byte_repeats, "CROWD", 20)
    monkeypatch.setattr(byte_repeats, "saved", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in byte_repeats.remove_repeated_bytes(docs).collect()}
    assert found == {i: 900 if i < 40 else 0 for i in range(80)}
    assert made["byte-alike"] <= 900 // byte_repeats.BLOCK + 10


def test_mixing_meets_its_targets(docs, empty, rows):
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(
        size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum")
    )
    assert (by_source["size"] == by_source["stated"]).all()
    assert (by_source["target"] - by_source["taken"]).between(-1e-6, 1).all()
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert _counted(mixing.mix_sources(docs), "*") == _counted(mixing.mix_sources(docs.repartition(5)), "*")
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.repeat_to_budget(docs).columns == docs.columns


def test_packing_keeps_conflicts_apart(docs, empty, rows):
    packed = packing.pack_documents(packing.packing_input(docs), capacity=128, shard_rows=50).toPandas()
    sizes = Counter()
    for doc_id, text, *_ in rows:
        sizes[doc_id] += len(re.findall(WORD, text or ""))
    assert packed.groupby("doc_id", dropna=False)["n_words"].sum().sum() == sum(sizes.values())
    binned = packed[packed["bin_id"].notna()].sort_values(["bin_id", "bin_offset"])
    assert binned.groupby("bin_id")["n_words"].sum().max() <= 128
    ends = binned["bin_offset"] + binned["n_words"]
    same = binned["bin_id"].eq(binned["bin_id"].shift())
    assert (binned["bin_offset"][same] == ends.shift()[same]).all()
    source = {r[0]: r[3] for r in rows}
    used = Counter((b, source[d]) for b, d in zip(binned["bin_id"], binned["doc_id"]) if d == d and source[d])
    assert max(used.values()) == 1
    assert packing.pack_documents(packing.packing_input(empty)).count() == 0


def test_longest_match_counts():
    vocabulary = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"abc", b"bcde", b"cd", b" abcdef"]
    matcher = token_counts.build_matcher(vocabulary)

    def greedy(text):
        count = 0
        for word in re.findall(WORD, text or ""):
            rest = b" " + word.encode()
            while rest:
                rest = rest[max(len(t) for t in vocabulary if rest.startswith(t)) :]
                count += 1
        return count

    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdef é\n", k=rng.randint(0, 60))) for _ in range(300)] + [None, ""]
    assert token_counts.count_tokens(matcher, pa.array(texts)).tolist() == [greedy(t) for t in texts]


def test_top_matches(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (300, 40)).astype(float)
    vectors[50:60] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0]), (999, None)], "vec_id long, embedding array<double>")
    want = set()
    for q in range(0, 300, 50):
        ranked = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)}
    found = vector_search.top_matches(table, table.filter("vec_id % 50 = 0 and vec_id < 300"))
    assert {tuple(r) for r in found.collect()} == want
    assert vector_search.top_matches(table.limit(0), table.limit(0)).count() == 0


def test_languages_held_out(spark, docs, empty, sf001):
    found = language.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.filter("held_out").join(truth, "doc_id").selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.97
    model = language.train_languages(docs.select("doc_id", "text", "lang"))
    odd = docs.select("text", language.language_column(model).alias("p")).filter("text is null or not text rlike '[a-zA-Z]'")
    assert {r["p"]["lang_pred"] for r in odd.collect()} == {"und"}
    assert language.train_languages(empty.select("doc_id", "text", "lang")) is None


def test_quality_agrees_with_labels(spark, docs, empty, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality is not null").withColumnRenamed("quality", "label")
    both = quality.scored_documents(spark, sf001).join(labels, "doc_id")
    assert both.selectExpr("avg(cast(good = (label = 1) as int))").first()[0] > 0.95
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_low_quality(docs, nothing).count() == docs.count()
    assert quality.drop_low_quality(empty, nothing).count() == 0


def test_one_view_of_quality_teaches_the_other(spark):
    """Made-up documents: no labelled one has a source, so only the text view can teach what the sources are worth."""
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        good = i % 2
        text = " ".join(rng.choices(["garden", "river", "letter", "winter"] if good else ["$$$", "xx99", "!!!", "0000"], k=30))
        source = None if i < 300 else "library" if good else "market"
        rows.append((i, text, source, "en", 150))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(4)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    sources = pa.array(["library", "market"])
    good, bad = model.meta.odds(quality.meta_features(sources, pa.array(["en", "en"]), pa.array([150, 150])))
    assert good > 1 and bad < -1
    alone = quality.train_quality(docs, labels, rounds=0).meta
    good, bad = alone.odds(quality.meta_features(sources, pa.array(["en", "en"]), pa.array([150, 150])))
    assert abs(good - bad) < 0.1


def test_near_duplicates_with_a_common_passage(spark):
    """Many texts that share most of one passage: some edited enough to be unlinked, some pairs of them linked."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(90):
        words = list(base)
        for place in rng.sample(range(60), rng.choice([1, 2, 4, 6])):
            words[place] = f"x{i}y{place}"
        texts.append(words + [f"t{i}n{j}" for j in range(rng.choice([0, 0, 5, 15]))])
    texts += [words + ["end"] for words in texts[::7]]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if component[i] != component[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert found == dict(enumerate(component))
    assert 10 < len(set(component)) < 90


def test_few_texts_with_a_common_passage_are_compared_whole(spark, monkeypatch):
    """A small group needs no grouping by single shingles to find its last two members linked."""
    monkeypatch.setattr(near_dedup, "_rarest_shingles", lambda *_: pytest.fail("taken apart"))
    texts = [" ".join([f"w{j}" for j in range(40)] + [f"t{i}n{j}" for j in range(20)]) for i in range(12)]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[-1] + " end"])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert found == {i: min(i, 11) for i in range(13)}


def test_near_copies_go_by_row_not_by_id(spark):
    """Made-up texts: an id with a near copy and a text of its own, and one with two near copies."""
    words = [f"w{i}" for i in range(100)]
    near = [" ".join([*words, end]) for end in ("a", "b", "c", "d")]
    rows = [(1, near[0]), (2, near[1]), (2, "a text of its own"), (3, near[2]), (3, near[3]), (None, None), (None, ""), (4, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, dropped string")
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    want = [(1, near[0]), (2, "a text of its own"), (4, "short"), (None, ""), (None, None)]
    assert _counted(kept, "doc_id", "text") == Counter(want)


def test_sets_are_grouped_by_short_keys():
    texts = pa.record_batch([pa.array(_made_up_texts())], ["text"])
    keys = np.concatenate([np.asarray(batch.column(0)) for batch in near_dedup._index(iter([texts]))])
    assert len(keys) and keys.min() >= 0 and keys.max() < 1 << 40


def _peak_bytes(work) -> int:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_sorting_gathered_stretches_takes_little_memory():
    rng = np.random.default_rng(2)
    number = byte_repeats.GATHER_BYTES // 1000 + 1
    stretches = {(i // 2, False, rng.integers(97, 123, 1000, dtype=np.uint8).tobytes()): [(i, 0)] for i in range(number)}
    assert _peak_bytes(lambda: list(byte_repeats._repeated(stretches))) < 100e6


def test_a_view_is_fitted_on_one_copy_of_its_lessons(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.random((4000, 300), dtype=np.float32)
    y = (x[:, 0] > 0.5).astype(float)
    given = x.copy()
    fit = quality.fit_logistic(x, y)
    assert (x == given).all()
    fitted = []
    used, more = np.arange(len(x)) < 2000, quality.Lessons(x[2000:], y[2000:])
    assert _peak_bytes(lambda: fitted.append(quality._fitted(x, y, used, more))) < 1.8 * x.nbytes
    assert (fitted[0].weights == fit.weights).all() and (x == given).all()
