"""Corpus jobs against plain versions, on texts made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from billwright.llm import (exact_dedup, language, mixing, near_copies, packing, quality_rules, rans,
                            secret_spans, token_counts, token_files, toxicity)
from billwright.llm.tokens import TextEncoder, default_tokenizer, pack_ids, tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, odd blanks, repeats, nulls, a repeated id and a long text."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(5, 150))) for _ in range(60)]
    texts += [t.replace(" ", "\n", 2) + " end" for t in texts[:15]] + texts[:5]
    texts += [texts[0].replace(" ", "  \t"), texts[1].upper(), None, "", " \n", "one", "two words",
              "two words", "... 12", "<|endoftext|> 日本 İß", " ".join(pick.choices(words, k=9000))]
    found = [(k, t, ["en", "de", None][k % 3], ["a", "a", "a", "b", None][k % 5], "x", None)
             for k, t in enumerate(texts)]
    return found + [found[3], (4, "another text of id four", "en", "b", None, None),
                    (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def listed(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_word_encoder_equals_the_tokenizer(tokenizer):
    ours, pick = TextEncoder(tokenizer_definition()), random.Random(5)
    parts = [" ", "\n", "\x1c", "\xa0", "a", "B", "É", "Σ", "İ", "'s", "1", "²", "<|endoftext|>",
             "́", "日本", "\xad", "\x00", "_", "ŉ", "😀"]
    for _ in range(2000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        encoded = tokenizer.encode(text, add_special_tokens=False)
        assert ours.encode(text) == pack_ids(encoded.ids)
        assert [tuple(s) for s in ours.spans(text)] == encoded.offsets


def test_tokenizers_with_blanks_in_tokens_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, theirs = TextEncoder(tokenizer_definition(path)), Tokenizer.from_file(path)
    text = "two  words\n\nand more"
    assert ours.encode(text) == pack_ids(theirs.encode(text, add_special_tokens=False).ids)


def test_packing_covers_every_id_once(docs, empty, rows, tokenizer):
    pieces = packing.pack_documents(docs, longest=64).toPandas()
    assert (pieces["length"] & (pieces["length"] - 1) == 0).all() and pieces["length"].max() == 64
    assert pieces["sequence_id"].is_unique
    packed = defaultdict(int)
    for p in pieces.itertuples():
        packed[None if p.doc_id != p.doc_id else p.doc_id] += p.length
    want = defaultdict(int)
    for r in rows:
        want[r[0]] += len(ids_of(tokenizer, r[1]))
    assert packed == want
    longest = max(rows, key=lambda r: len(r[1] or ""))
    own = pieces[pieces.doc_id == longest[0]].sort_values("start")
    assert b"".join(own.ids) == pack_ids(ids_of(tokenizer, longest[1]))
    assert packing.pack_documents(empty).count() == 0


def test_coder_round_trip():
    pick = np.random.default_rng(1)
    for values in (np.empty(0, int), np.array([7]), np.full(5000, 3),
                   pick.zipf(1.3, 100_000) % 40_000, np.arange(49_000)):
        table = rans.FrequencyTable.of(values)
        assert np.array_equal(rans.Decoder(table).decode(*rans.encode(values, table), len(values)),
                              values)


def test_token_files_round_trip(spark, docs, empty, rows, tokenizer, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"))
    found = token_files.document_digests(token_files.read_token_files(spark, str(tmp_path / "a")))
    got = sorted(found.collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: (
        i is not None, i or 0))
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    assert sorted(r["ids_crc32"] for r in got) == sorted(
        zlib.crc32(pack_ids(ids_of(tokenizer, r[1]))) for r in rows)
    token_files.write_token_files(empty, str(tmp_path / "b"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_tokens_go_to_the_section_with_most_characters():
    spans, starts = np.array([[0, 4], [4, 10], [10, 12]]), np.array([0, 5, 11])
    owners = {rule: token_counts.sections_of_tokens(spans, starts, rule)[0].tolist()
              for rule in token_counts.RULES}
    assert owners == {"most": [0, 1, 1], "first": [0, 0, 1], "last": [0, 1, 2]}


def test_section_counts_add_up(docs, rows, tokenizer):
    counts = Counter()
    for r in token_counts.section_token_counts(docs).collect():
        counts[r["doc_id"]] += r["n_tokens"]
    want = Counter()
    for r in rows:
        want[r[0]] += len(ids_of(tokenizer, r[1])) - 1
    assert counts == want


def test_exact_copies(docs, empty, rows):
    texts = defaultdict(list)
    for r in rows:
        texts[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = [(i, min((x for x in ids if x is not None), default=None), len(ids))
            for ids in texts.values() for i in ids]
    assert listed(exact_dedup.mark_copies(docs), "doc_id", "keep_id", "group_size") == sorted(
        want, key=str)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts)
    assert exact_dedup.mark_copies(empty).count() == 0


def test_filters_merge_without_loss():
    values = np.sort(np.random.default_rng(2).integers(0, 2**52, 500).astype(np.uint64)
                     | np.uint64(5 << 52))
    packed = exact_dedup.pack_filter(values, np.arange(500))
    got, counts = exact_dedup.unpack_filter(5, packed)
    assert np.array_equal(got, values) and np.array_equal(counts, np.arange(500))


def near_copies_by_all_pairs(rows):
    """The component's number of each row, and (doc_id, shingles, least id of the component)."""
    def shingles(text):
        words = WORDS(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def top(k):
        return k if parent[k] == k else top(parent[k])

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[top(a)] = top(b)
    ids = defaultdict(list)
    for k, r in enumerate(rows):
        ids[top(k)].append(r[0])
    return [top(k) for k in range(len(rows))], [
        (r[0], len(sets[k]), min((i for i in ids[top(k)] if i is not None), default=None))
        for k, r in enumerate(rows)]


def test_near_copies_equal_all_pairs(docs, empty, rows):
    _, want = near_copies_by_all_pairs(rows)
    got = near_copies.near_copy_components(docs)
    assert listed(got, "doc_id", "n_shingles", "component_id") == sorted(want, key=str)
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_copy_components(empty).count() == 0


def test_one_text_of_each_component_stays(spark, docs, rows):
    # Invented texts: unrelated ones without an id or under one id, and near copies of two.
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcdef"]
    more = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]]
    more += [(None, texts[0] + " end"), (5, texts[3] + " end"), (None, texts[1])]
    kept = near_copies.drop_near_copies(spark.createDataFrame(more, "doc_id long, text string"))
    found = listed(kept, "doc_id", "text")
    assert len(found) == 6 and {t[:2] for _, t in found} == {t[:2] for t in texts}
    assert [i for i, _ in found] == [5, 7, 7, None, None, None]
    tops, _ = near_copies_by_all_pairs(rows)
    left = near_copies.drop_near_copies(docs).where("text rlike '[^ \\\\n]'").count()
    assert left == len({top for top, r in zip(tops, rows, strict=True) if WORDS(r[1] or "")})


def test_near_copies_among_pages_of_one_passage(spark, monkeypatch):
    # Invented pages: a passage of 100 words and 4 to 30 others, some shared with the page before.
    monkeypatch.setattr(near_copies, "CHUNK_POINTS", 8)
    pick, passage, rows = random.Random(8), " ".join(f"p{k}" for k in range(100)), []
    for k in range(120):
        own = [f"w{k}x{j}" for j in range(pick.randint(4, 30))]
        if k % 3 == 0 and rows:
            own = rows[-1][1].split()[100:-3] + own[:3]
        rows.append((k, " ".join([passage, *own])))
    _, want = near_copies_by_all_pairs(rows)
    assert 20 < len({w[2] for w in want}) < 110
    got = near_copies.near_copy_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert listed(got, "doc_id", "n_shingles", "component_id") == sorted(want, key=str)


@pytest.mark.parametrize("early", [0, 5, 2])
def test_a_hot_block_is_searched_in_chunks(spark, monkeypatch, early):
    monkeypatch.setattr(near_copies, "CHUNK_POINTS", 50)
    is_early = [int(early > 0 and k % early == 0) for k in range(600)]
    component = [0 if k < 150 else k for k in range(600)]
    blocks = spark.createDataFrame([(7, k, e, 0) for k, e in enumerate(is_early)],
                                   "shingle long, set_id long, early long, first long")
    stars = spark.createDataFrame([(k, 0) for k in range(1, 150)], "node long, component long")
    groups, pairs = defaultdict(list), set()
    for r in near_copies.search_groups(blocks, stars).collect():
        groups[r["x"], r["y"]].append(r)
    for group in groups.values():
        assert len(group) <= 150  # two chunks of about 50 each
        pairs |= {frozenset((a["set_id"], b["set_id"])) for a in group if a["asks"]
                  for b in group if b["answers"]}
    assert all(frozenset((a, b)) in pairs for a in range(600) for b in range(a)
               if component[a] != component[b] and (is_early[a] or is_early[b]))
    assert early or not groups


def test_tree_finds_every_reachable_point():
    counts = np.random.default_rng(4).poisson(2, (600, near_copies.GROUPS))
    counts[300:] = counts[:300]
    counts[300:, 0] += 5
    tree = near_copies.CountTree(counts)
    for k in range(0, 600, 37):
        both = counts.sum(1) + counts[k].sum()
        want = np.flatnonzero(9 * np.minimum(counts, counts[k]).sum(1) >= 4 * both)
        assert np.array_equal(np.sort(tree.reachable(counts[k])), want)


def test_secrets_of_one_owner_are_added(spark):
    # Invented credentials: one value that every source shows, one that a single source holds.
    shared, own = "Ab12Cd34Ef56Gh78Ij90Kl", "Zx98Yw76Vu54Ts32Rq10Po"
    rows = [(k, f"é use {shared} here", s) for k, s in enumerate("abcd")]
    rows += [(9, f"see {own} and Token: 'abcdefgh1' token: secret: x", None), (10, None, "a")]
    found = secret_spans.secret_report(secret_spans.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")))
    got = {r["doc_id"]: (r["n_assign"], r["spans"]) for r in found.collect()}
    assert got == {**{k: (0, "") for k in (0, 1, 2, 3, 10)}, 9: (1, "opaque:4:26,assign:31:48")}


def test_a_value_copied_into_many_repositories_is_no_secret(spark, empty):
    # Invented credentials: one that an owner has in 30 repositories, one that is in 3 of them.
    rows = [(k, "use Ab12Cd34Ef56Gh78Ij90Kl" + " or Zx98Yw76Vu54Ts32Rq10Po" * (k < 3), "a", "x")
            for k in range(30)]
    table = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, "
                                                   "spans string")
    found = secret_spans.secret_report(secret_spans.find_secrets(table))
    want = [(k, "opaque:30:52", 1) if k < 3 else (k, "", 0) for k in [*range(30), 0]]
    assert [r[:2] for r in listed(found, "doc_id", "spans")] == sorted([w[:2] for w in want], key=str)
    assert secret_spans.secret_report(secret_spans.find_secrets(empty)).count() == 0


def test_access_keys_count_from_their_fewest_characters(spark):
    # Invented access keys, each alone in its text.
    rows = [(n, f"key {'AKIA' + 'Q7' * 8:.{n}} end", "a") for n in (15, 16, 19, 20)]
    found = secret_spans.secret_report(secret_spans.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert listed(found, "doc_id", "n_access", "spans") == [
        (15, 0, ""), (16, 1, "access:4:20"), (19, 1, "access:4:23"), (20, 1, "access:4:24")]


def test_mix_reaches_its_targets(docs, empty, rows):
    assert mixing.source_targets([100, 100, 100], (3, 1, 2)) == [200, pytest.approx(250 / 3),
                                                                 pytest.approx(500 / 3)]
    taken = mixing.words_taken(mixing.mix_sources(docs)).toPandas()
    assert len(taken) == len(rows) and (taken["taken"] <= 2 * taken["size"]).all()
    for _, part in taken.groupby("source_size"):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 1
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.words_taken(mixing.mix_sources(empty)).count() == 0


def test_quality_counts_and_cutoffs(spark, docs, rows):
    def plain(text):
        words, text = WORDS(text or ""), text or ""
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1
                 for j in range(3)}
        lines = [x for x in text.split("\n") if WORDS(x)]
        return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")),
                len(lines) - len(set(lines)), len(again))

    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    out = quality_rules.apply_quality_rules(docs, labels)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert listed(out, *columns) == sorted((plain(r[1]) for r in rows), key=str)
    assert quality_rules.binomial_tail(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    assert quality_rules.binomial_tail(1, 2, 0.5) == pytest.approx(0.75)


def test_quality_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(k):
        read.add(1)
        return f"made up text {k}"

    docs = spark.range(40).select(F.col("id").alias("doc_id"),
                                  text.asNondeterministic()("id").alias("text"))
    labels = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert len(quality_rules.apply_quality_rules(docs, labels).collect()) == 40
    assert read.value == 40


def test_quality_cutoffs_keep_the_limit_for_each_length_class(spark, empty):
    # Invented texts of 60 and 150 words. Bad ones carry symbols. Of the good ones, no short one
    # does, but every twentieth long one, which is more than the limit allows.
    rows = []
    for k in range(4000):
        long, bad = k % 2, k % 8 < 2
        marked = bad or (long and k % 40 == 39)
        words = [f"w{k:04}x{j}" for j in range(150 if long else 60)]
        rows.append((k, " ".join(words) + " ###########" * (5 * marked), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(
        table.select("doc_id", "text"), table.select("doc_id", "quality")).collect()}
    assert out == {k: bool(k % 2 or good) for k, _, good in rows}
    assert quality_rules.apply_quality_rules(empty, table.select("doc_id", "quality")).count() == 0


def test_languages(spark, docs, empty):
    known = {"aa": "la casa de papel que corre", "bb": "der hund und die katze schlafen"}
    rows = [(k, f"{text} {k}", lang) for k in range(30) for lang, text in known.items()]
    rows += [(99, None, "aa"), (98, "12 !", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for r in language.identify_languages(table).collect():
        assert r["lang_pred"] in (known if r["doc_id"] < 90 else ["und"]) and 0 <= r["score"] <= 1
    good = language.identify_languages(table).join(table, "doc_id").where("lang = lang_pred")
    assert good.count() >= 60
    assert language.keep_identified(empty).count() == 0
    codes = language.codewords(7)
    assert min((codes[a] != codes[b]).sum() for a in range(7) for b in range(a)) >= 4


def test_any_number_of_languages_is_counted_whole(spark):
    rows = [(f"text {k} abc", f"l{k:04}") for k in range(1100)]
    names, totals = language.language_totals(
        spark.createDataFrame(rows, "text string, lang string").repartition(4))
    assert names == [lang for _, lang in rows]
    assert np.allclose(totals.sum(1), 1)


def test_toxicity(spark, empty):
    # Invented texts; "zork" plays the part of an insult.
    pick = random.Random(6)
    rows = [(k, " ".join(pick.choices(["sun", "rain", "wind"], k=9) + ["Zork!"] * (k % 4 == 0)))
            for k in range(400)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1)],
                                   "doc_id long, toxic int")
    for r in toxicity.score_toxicity(table, labels).collect():
        assert r["predicted"] == int(r["doc_id"] % 4 == 0 and r["doc_id"] < 900)
    none = toxicity.score_toxicity(table, labels.limit(0)).select("score").distinct().collect()
    assert [r["score"] for r in none] == [0.0]
    assert toxicity.score_toxicity(empty, labels).count() == 0


@pytest.mark.parametrize("n", [9, 300, 700])
def test_nearest_examples_are_exact(n):
    pick = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(pick.choices(letters, range(1, 27), k=8)) for _ in range(n)] + [""]
    run = next(iter(near_copies.runs(pa.array(texts))))
    terms = np.unique(toxicity._words(run)[0])
    factors = np.array([pick.random() for _ in terms])
    index = toxicity.ExampleIndex(terms, factors, *toxicity._known(run, terms), np.zeros(n + 1),
                                  np.arange(n + 1))
    found, like = index.nearest(run)
    dense = np.zeros((n + 1, len(terms)))
    for k, text in enumerate(texts):
        for word, count in Counter(text.split()).items():
            at = np.searchsorted(terms, toxicity._words(next(near_copies.runs(pa.array([word]))))[0])
            dense[k, at] = (1 + np.log(count)) * factors[at]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    cosines = dense @ dense.T
    want = -np.sort(-cosines, axis=1)[:, :toxicity.NEIGHBOURS]
    assert np.allclose(like[:, :want.shape[1]], want, atol=1e-5)
    ids = index.doc_ids[found[:, 0]][:-1]
    assert np.allclose(cosines[np.arange(n), ids], 1)


def test_a_rare_insult_counts(spark):
    # Invented texts; each made-up insult is in four of them only.
    pick = random.Random(9)
    rows = [(k, " ".join(pick.choices(["sun", "rain", "wind", "snow", "hail"], k=9)
                         + [f"zork{k // 4 % 40}"] * (k % 4 == 0) * 2)) for k in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows],
                                   "doc_id long, toxic int")
    out = toxicity.score_toxicity(table, labels).where("held_out").collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in out) >= 0.95 * len(out)


def test_pipeline_stages_keep_the_columns(spark, docs, empty):
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
            assert table.columns == docs.columns
