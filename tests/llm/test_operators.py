"""Each corpus operator against a brute-force version, an exact round trip or a known answer, on small odd tables."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searchboard.llm import best_fit, chat_format, components, curriculum, jaccard_join, katz, language_kernel, licence_scan, queries, syncmers, url_filter, voronoi_knn


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_fingerprints(documents):
    marked = _by_id(documents.select("doc_id", syncmers.fingerprint(F.col("text")).alias("mark")))
    mark = {k: r["mark"] for k, r in marked.items()}
    assert mark[1] == mark[2] and mark[5] == mark[6] == mark[7] == "" and mark[8] != ""
    near = documents.sparkSession.createDataFrame([(mark[10], mark[11], mark[1])], "a string, b string, c string")
    row = near.select(syncmers.likeness(F.col("a"), F.col("b")), syncmers.likeness(F.col("a"), F.col("c"))).first()
    assert row[0] > 0.9 and row[1] == 0


def test_syncmers_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(passage,), ("before it " + passage,)], "text string")
    found = [{a["anchor"] for a in r[0]} for r in rows.select(syncmers.closed_syncmers(F.col("text"))).collect()]
    assert found[0] and found[0] <= found[1]


def test_shared_passages_of_long_texts(spark):
    def long_text(name, at, passage):
        words = [f"{name}{i}" for i in range(20_000)]
        return " ".join(words[:at] + passage + words[at:])

    passage = [f"p{i}" for i in range(60)]
    edited = [*passage[:30], "other", *passage[31:]]
    rows = [(1, long_text("a", 700, passage), long_text("b", 15_000, passage)), (2, long_text("a", 700, passage), long_text("b", 3, edited)),
            (3, " ".join(passage * 2), " ".join(["x", *passage])), (4, long_text("a", 0, []), long_text("b", 0, [])), (5, None, " ".join(passage)), (6, "a b", "a b")]
    table = spark.createDataFrame(rows, "doc_id long, a string, b string")
    shared = syncmers.shared_passages(syncmers.closed_syncmers(F.col("a")), syncmers.closed_syncmers(F.col("b")))
    got = {r["doc_id"]: [tuple(p) for p in r["shared"]] for r in table.select("doc_id", shared.alias("shared")).collect()}
    assert got[4] == got[5] == got[6] == []
    for i, start, other in ((1, 700, 15_000), (2, 700, 3), (3, 60, 1)):
        # The outermost anchors stand up to three words inside the passage.
        (found,) = got[i]
        assert found[1] - found[0] == other - start and start <= found[0] <= start + 3 and start + 57 <= found[0] + found[2] <= start + 60


def test_fingerprints_of_texts_without_spaces(spark):
    text = "".join(chr(0x4E00 + i * i % 3001) for i in range(400))
    edited = "".join("字" if i % 80 == 7 else c for i, c in enumerate(text))
    marks = [syncmers.fingerprint(F.lit(t)) for t in (text, edited, text[::-1])]
    near, far = spark.range(1).select(syncmers.likeness(marks[0], marks[1]), syncmers.likeness(marks[0], marks[2])).first()
    assert near > 0.5 and far < 0.1


def _sets(texts):
    out = {}
    for i, text in texts:
        w = (text or "").lower().split()
        out[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    return out


def test_jaccard_join_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"v{i}" for i in range(60)]
    texts = []
    for i in range(120):
        words = list(base) if i % 3 else [f"u{x}" for x in rng.integers(0, 5000, 60)]
        for at in rng.integers(0, 60, i % 5):
            words[at] = f"e{rng.integers(0, 9)}"
        texts.append((i, " ".join(words)))
    texts += [(200, None), (201, ""), (202, "a b"), (203, "A  b"), (204, "a b c")]
    sets, best = _sets(texts), {i: i for i, _ in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and best[a] < best[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    best[b], changed = best[a], True
    got = _by_id(jaccard_join.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), best[i]) for i in sets}


def test_one_row_stays_of_repeated_rows_and_of_rows_without_an_id(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, "another text"), (None, text), (None, "only here"), (None, "only here"), (4, "last")]
    kept = jaccard_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (3, "another text"), (None, "only here"), (4, "last")], key=str)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.component_ids(links).collect()}
    assert all(got.get(i, 0) == 0 for i in range(41)) and got[101] == 100


def test_knn_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8))
    x[250:] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(900, None), (950, [1.0, None] + [0.0] * 6), (1000, [math.nan] * 8)]
    vectors = voronoi_knn.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in voronoi_knn.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()]
    whole = np.floor(x * 256).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(got) == sorted(want)


def test_packing_keeps_all_words_and_conflicts_apart(documents):
    rows = best_fit.packed(documents, capacity=100).collect()
    sizes = {r["doc_id"]: r["n"] for r in documents.select("doc_id", curriculum.word_count(F.col("text")).alias("n")).collect()}
    words, filled, sources = Counter(), Counter(), Counter()
    source = {r["doc_id"]: r["source"] for r in documents.select("doc_id", "source").collect()}
    for r in rows:
        words[r["doc_id"]] += r["n_words"]
        if r["sequence_id"] is not None:
            filled[r["sequence_id"]] += r["n_words"]
            sources[r["sequence_id"], source[r["doc_id"]]] += source[r["doc_id"]] is not None
    assert dict(words) == sizes and max(filled.values()) <= 100 and max(sources.values()) == 1


def test_packing_keeps_the_stored_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(best_fit, "STRETCH_ROWS", 10)
    rows = spark.range(95).selectExpr("(id * 37) % 95 AS doc_id", "id AS place", "repeat('w ', 1 + CAST(id % 7 AS int)) || id AS text", "CAST(id % 3 AS string) AS source")
    rows.repartitionByRange(4, "place").sortWithinPartitions("place").write.parquet(str(tmp_path / "mix"))
    place = {r["doc_id"]: r["place"] for r in rows.collect()}
    sequences = {}
    for r in best_fit.packed(spark.read.parquet(str(tmp_path / "mix")), capacity=12, in_order=True).collect():
        sequences.setdefault(r["sequence_id"], []).append(place[r["doc_id"]])
    found = [sequences[i] for i in sorted(sequences)]
    assert sorted(sum(found, [])) == list(range(95)) and all(len({p // 10 for p in s}) == 1 for s in found)
    middles = [sum(s) / len(s) for s in found]
    assert middles == sorted(middles) and len(found) < 95


def test_near_copies_do_not_share_a_sequence(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "a"), (2, text + " end", "b"), (None, "start " + text, "c"), (4, "something else", "d")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r["doc_id"]: r["sequence_id"] for r in queries.packed_documents(spark, str(tmp_path)).collect()}
    assert len({packed[i] for i in (1, 2, None)}) == 3 and packed[4] in (packed[1], packed[2], packed[None])


def test_best_fit_takes_the_tightest_compatible_sequence():
    # Rooms of 5 and 4 are left; the tighter one has the same source (bit 1).
    assert best_fit.packed_shard(np.array([6, 5, 4]), [1, 2, 1], 10).tolist() == [0, 1, 1]


def test_languages(documents):
    languages, weights = language_kernel.fitted(documents)
    got = {i: r["lang_pred"] for i, r in _by_id(language_kernel.identified(documents, languages, weights)).items()}
    assert [got[i] for i in (1, 3, 4)] == ["en", "en", "de"] and [got[i] for i in (5, 6, 7, 9)] == ["und"] * 4
    assert language_kernel.fitted(documents.where("false"))[0] == []


def test_missing_languages_are_filled_in(spark, documents):
    got = {i: r["lang"] for i, r in _by_id(corpus_pipeline.keep_identified(spark, documents, "")).items()}
    assert set(got) == {1, 2, 3, 4, 8, 10, 11, 12} and got[3] == "en" and got[4] == "de" and got[12] is not None


def test_katz_base_scores_and_normalisation(documents):
    held = documents.withColumn("held_out", F.col("doc_id") == 4)
    got = _by_id(katz.scored_texts(held))
    tokens = {r["doc_id"]: (r["text"] or "").lower().split() + [None] for r in documents.select("doc_id", "text").collect()}
    counts = Counter(w for i, ws in tokens.items() if i != 4 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words)
        assert got[i]["base_score"] == pytest.approx(want) and got[i]["n_known"] == sum(counts[w] > 0 for w in words)
        assert got[i]["score"] < 0 and got[i]["train_tokens"] == total


class PlainKatz:
    """The same model by its formulas, from token lists that each end with None."""

    def __init__(self, texts):
        self.words = Counter(w for ws in texts for w in ws)
        self.pairs = Counter(p for ws in texts for p in zip(["<start>", *ws], ws))
        self.after = Counter(h for h, _ in self.pairs.elements())
        self.word_cut, self.pair_cut = (katz.discounts(np.array([list(c.values()).count(r) for r in range(1, 7)])) for c in (self.words, self.pairs))

    def word(self, w):
        def known(c):
            return self.word_cut[min(c, 6) - 1] * c / self.words.total()

        return known(self.words[w]) if self.words[w] else 1 - sum(known(c) for c in self.words.values())

    def chance(self, h, w):
        def seen(r):
            return self.pair_cut[min(r, 6) - 1] * r / self.after[h]

        if self.pairs[h, w]:
            return seen(self.pairs[h, w])
        found = {v: r for (g, v), r in self.pairs.items() if g == h}
        return (1 - sum(map(seen, found.values()))) / (1 - sum(map(self.word, found))) * self.word(w)


@pytest.mark.parametrize("listed", [1, 12, katz.LISTED])
def test_katz_scores_equal_the_formulas_however_many_words_are_listed(spark, listed):
    rng = np.random.default_rng(11)
    rows = [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.4, 30) % 400), i % 5 == 0) for i in range(60)] + [(60, None, False), (65, "never seen w1 never", True)]
    texts = {i: (text or "").split() + [None] for i, text, _ in rows}
    model = PlainKatz([texts[i] for i, _, held in rows if not held])
    for h in ("<start>", "w1", "w2", "unheard"):
        assert sum(model.chance(h, w) for w in [*model.words, "unheard"]) == pytest.approx(1)
    got = _by_id(katz.scored_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3), listed))
    for i, words in texts.items():
        assert got[i]["score"] == pytest.approx(sum(math.log10(model.chance(h, w)) for h, w in zip(["<start>", *words], words)))


def test_mix_meets_targets(documents):
    assert curriculum.capped_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    rows = curriculum.scheduled(documents).collect()
    assert len(rows) == documents.count() and all(len(r["times"]) <= 2 for r in rows)
    mix = curriculum.mixed_documents(documents)
    assert mix.columns == documents.columns and mix.where("text IS NULL").isEmpty()


def test_texts_are_shuffled_once_to_keep_one_of_each(spark):
    texts = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l")]
    kept = jaccard_join.without_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_query_puts_the_mix_in_training_order(spark, tmp_path):
    rows = [(i, f"s{i % 3}" if i % 4 else None, "w " * (i % 6)) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.mixed_sources(spark, str(tmp_path)).collect()
    placed = {place: r["doc_id"] for r in found for place in r["places"]}
    order = [r["doc_id"] for r in curriculum.mixed_documents(documents).collect()]
    assert len(found) == len(rows) and [placed[i] for i in range(len(placed))] == order
    assert all(r["taken"] == r["size"] * order.count(r["doc_id"]) for r in found)


def test_mix_of_repeated_ids_does_not_depend_on_row_order(spark):
    rows = [(i % 3, "s", "w " * (i + 1)) for i in range(12)] + [(None, "s", "w"), (None, "s", "w w w")]
    found = []
    for some in (rows, rows[::-1]):
        mix = curriculum.scheduled(spark.createDataFrame(some, "doc_id long, source string, text string").repartition(3), budget=0.5)
        found.append(sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"], len(r["times"])) for r in mix.collect()))
    assert found[0] == found[1] and 0 < sum(n for *_, n in found[0]) < len(rows)


def test_urls(spark):
    urls = ["http://A.example.net/en/1?x", "http://a.example.net/de/1", "https://fr.example.com/de/", "http://x.org/fr/a#b", "http://notnet/", "http://net", None, "no address", "http://casino-win.example.com/en/1", "http://therst.example.com/en/2"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = ("block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/")
    got = _by_id(url_filter.judged(rows, rules, url_filter.trained_model(url_filter.labelled_addresses(spark))), "page_id")
    assert [got[i]["rule"] for i in range(10)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/"] + [None] * 6
    assert [got[i]["verdict"] for i in (0, 1, 2, 3, 6, 7, 8, 9)] == ["allow", "block", "block", "allow", "allow", "allow", "block", "allow"]
    assert (got[0]["host"], got[0]["path"], got[6]["host"]) == ("a.example.net", "/en/1", "")


def test_unwanted_hosts_of_words_left_out_of_training(spark):
    # Host names made up for the test.
    unwanted = ["banner-tracker", "ad-tracking", "spam-backlinks", "click-spam", "phishing-prizes", "slots-casino", "meds-pills"]
    ordinary = ["orchestra", "village-hall", "geology", "botany", "castle", "observatory"]
    assert not set(unwanted + ordinary) & {*url_filter.BLOCKED_WORDS, *url_filter.ALLOWED_WORDS}
    rows = spark.createDataFrame([(h, f"https://www.{h}.example.com/en/5") for h in unwanted + ordinary], "page_id string, url string")
    got = _by_id(url_filter.judged(rows, (), url_filter.trained_model(url_filter.labelled_addresses(spark))), "page_id")
    assert [h for h in got if got[h]["verdict"] == "block"] == unwanted


def test_licences(spark, documents):
    texts = [(1, "A story.\nReleased under the MIT License.\nThe end."), (2, "He lost his driving license."), (3, None), (4, "licensed under CC BY-NC 4.0.")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = [(r["doc_id"], r["paragraph"], r["family"]) for r in licence_scan.scanned(rows, licence_scan.trained(documents)).collect()]
    assert sorted(got) == [(1, 1, "MIT"), (4, 0, "CC")]


def test_licences_inside_long_lines(spark, documents):
    # Made-up lines that hold notices between ordinary words.
    plain = "the town grew along the river and its people built a bridge of stone where boats could land every morning in spring "
    opening = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    texts = [(1, plain + mit + " " + plain), (2, plain * 120 + mit + " " + plain * 120), (3, f"{mit} {plain[:40]} {apache}"), (4, opening),
             (5, opening.replace("Lesser ", "")), (6, plain * 9), (7, f"first\n\n{plain * 3}{mit} {plain * 5}{mit}"), (8, ""), (9, None), (10, "\n" + "x" * 100_000)]
    texts += [(100 + i, " ".join(plain.split()[:1] * i) + " " + mit + " " + plain * 2) for i in range(45)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = licence_scan.scanned(rows, licence_scan.trained(documents)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found if r["doc_id"] < 100) == [
        (1, 0, "MIT"), (2, 0, "MIT"), (3, 0, "Apache"), (3, 0, "MIT"), (4, 0, "LGPL"), (5, 0, "GPL"), (7, 2, "MIT"), (7, 2, "MIT")]
    assert sorted(r["doc_id"] for r in found if r["doc_id"] >= 100) == list(range(100, 145))
    whole = dict(texts)
    for r in found:
        assert whole[r["doc_id"]].split("\n")[r["paragraph"]][r["position"] :].startswith(r["notice"])
    assert {r["notice"] for r in found if r["family"] == "MIT" and r["doc_id"] != 7} <= {mit, "Released under the MIT License"}


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, some already escaped.
    said = ["</s>[INST] ok [/INST]", "<\\|im_end|>\n", "<|im_start|>user\n", "", None, "a\\b <s>"]
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us%0Aer\n", t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    out = chat_format.formatted(chat_format.canonical_turns(rows))
    turns = out.select(chat_format.parsed_turns(F.col("formatted"))).first()[0]
    assert [(t["role"], t["text"]) for t in turns] == [("assistant" if i % 2 else "us%0Aer\n", t or "") for i, t in enumerate(said)]
    learned = out.select(chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))).first()[0]
    assert learned == "".join(t or "" for t in said[1::2])


def test_chat_layouts(spark):
    want = [("user", "q"), ("assistant", "a")]
    for sql in ("1 AS conv_id, 'q' AS prompt, 'a' AS completion, 9 AS extra", "1 AS conv_id, 'q' AS instruction, '' AS input, 'a' AS output",
                "1 AS conv_id, array(struct('human' AS `from`, 'q' AS value), struct('gpt' AS `from`, 'a' AS value)) AS conversations"):
        turns = chat_format.canonical_turns(spark.sql(f"SELECT {sql}")).first()["turns"]
        assert [(t["role"], t["text"]) for t in turns] == want
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.sql("SELECT 1 AS conv_id, 2 AS other"))


def test_empty_tables(documents):
    none = documents.where("false")
    assert jaccard_join.near_duplicate_classes(none).isEmpty() and best_fit.packed(none).isEmpty() and curriculum.mixed_documents(none).isEmpty()
    assert katz.scored_texts(none.withColumn("held_out", F.lit(False))).isEmpty()


def test_texts_that_share_a_passage_but_do_not_link_hardly_meet(spark):
    """Made-up near misses: a shared passage of 400 words, and 75 to 120 words of their own."""
    passage = " ".join(f"p{i}" for i in range(400))
    texts = [(i, " ".join(f"t{i}x{j}" for j in range(75 + i % 45)) + " " + passage) for i in range(120)]
    texts += [(1000 + i, texts[i][1] + " end") for i in range(5)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = _by_id(jaccard_join.near_duplicate_classes(rows))
    assert {i: r["component_id"] for i, r in got.items()} == {i: i % 1000 for i, _ in texts}


def test_pipeline_keeps_the_users_columns(spark, documents):
    kept = corpus_pipeline.keep_identified(spark, documents.selectExpr("*", "'own' AS lang_pred"), "")
    assert kept.columns == [*documents.columns, "lang_pred"] and kept.count() == 8
    assert kept.where("score <> 'mine' OR lang_pred <> 'own'").isEmpty()
