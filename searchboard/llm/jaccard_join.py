"""Near-duplicate texts: all pairs whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

The hashes of all n-grams stand in one global order, which is cut into
fragments. Overlaps are counted fragment by fragment and summed:

1. Per fragment, count how many of a text's n-grams any other text has. A
   text for which the sum is below 80% of its set can have no partner; most
   texts end here. An n-gram found in several texts of one input block is sent
   once for the block, so a passage that a third of all texts share stays small.
2. Texts with equal sets are one class, represented by the smallest id.
3. Two sets that are similar enough share an n-gram among the first fifth of
   each set, rarest first. Each text is paired with the text that comes first
   for most of these; the pair's overlap is counted per fragment and summed.
4. Texts that are now in one component need no more links. Only pairs across
   components that share such an n-gram, early enough in both sets and at sizes
   that allow a link, are still to be counted. So a group of
   thousands of near copies costs a few comparisons for each, not all pairs.

No link between different texts is lost and no group is capped. n-grams are
compared by 48-bit hashes. A text with fewer words than an n-gram has its whole
word sequence as its one element; a null or blank text has an empty set and no
links. Ids are integers and should be unique; repeated rows count as copies and
rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchboard.llm.components import component_ids, kept
from searchboard.llm.text_blocks import Block, blocks, distinct, mixed

N_WORDS = 5
PERCENT = 80
TOKEN_BITS = 48
#: The fragments in which the overlap of a pair is counted.
PIECES = 4
#: n-gram frequencies are kept for this many hash buckets (a fixed 2 MB), to put frequent ones last.
FREQUENCY_BITS = 18
#: Sets up to this many bytes of ids are sent to all executors to filter the texts; larger ones are joined.
BROADCAST_BYTES = 32 << 20
#: What is known of each text after hashing: ``text_mark`` is a hash of its bytes.
_FACTS = ("doc_id", "n_shingles", "mark1", "mark2", "n_words", "text_mark")
#: A fragment for about so many bytes of text.
FRAGMENT_BYTES = 12 << 20
#: Sizes within about 4% of each other are compared by one join key.
SIZES_PER_E = 25
_STEPS = mixed(np.arange(1, N_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, 48-bit n-gram hash), sorted by both, and the number of words of each row."""
    words, row = block.words()
    n_words = np.bincount(row, minlength=len(block.offsets) - 1)
    if not len(words):
        return row, words, n_words
    total = np.zeros(len(words), np.uint64)
    for i, step in enumerate(_STEPS):
        same = row[i:] == row[: max(len(row) - i, 0)]
        total[: len(same)] += np.where(same, words[i:] * step, np.uint64(0))
    full = np.zeros(len(words), bool)
    full[: max(len(row) - N_WORDS + 1, 0)] = row[N_WORDS - 1 :] == row[: max(len(row) - N_WORDS + 1, 0)]
    first = np.concatenate(([True], row[1:] != row[:-1]))
    keep = full | (first & (n_words[row] < N_WORDS))
    keys = distinct((row[keep].astype(np.uint64) << np.uint64(TOKEN_BITS)) | (mixed(total[keep]) >> np.uint64(64 - TOKEN_BITS)))
    return (keys >> np.uint64(TOKEN_BITS)).astype(np.int64), keys & np.uint64((1 << TOKEN_BITS) - 1), n_words


def _facts(block: Block, row: np.ndarray, token: np.ndarray, n_words: np.ndarray) -> bytes:
    """For each text its id, the size of its set, two sums that tell sets apart, its words and its text_mark."""
    marks = []
    for seed in (1, 2):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(token + np.uint64(seed << 50)), dtype=np.uint64)))
        marks.append(np.diff(sums[np.searchsorted(row, np.arange(len(n_words) + 1))]).view(np.int64))
    return np.stack([block.column("doc_id"), np.bincount(row, minlength=len(n_words)), *marks, n_words, block.column("text_mark")]).astype("<i8").tobytes()


def _bytes6(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _fragments(parts: int):
    """Rows (part, block, facts, texts, sent, known, tokens): a block's n-grams in one fragment.

    ``sent`` and ``known`` count, for each row of ``texts``, the n-grams in ``tokens``
    and those already seen twice in the block. Of the latter, one each stands at
    the end of ``tokens`` for the other blocks. ``facts`` of all texts go with one of the fragments.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(blocks(batches)):
            row, token, n_words = _shingles(block)
            task = TaskContext.get().partitionId()
            name, facts = (task << 32) + number, _facts(block, row, token, n_words)
            part = ((token >> np.uint64(16)) * np.uint64(parts) >> np.uint64(TOKEN_BITS - 16)).astype(np.int64)
            ordered = np.sort(token)
            common = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
            at = np.minimum(np.searchsorted(common, token), max(len(common) - 1, 0))
            twice = common[at] == token if len(common) else np.zeros(len(token), bool)
            order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
            row, token, part, twice = row[order], token[order], part[order], twice[order]
            common_part = ((common >> np.uint64(16)) * np.uint64(parts) >> np.uint64(TOKEN_BITS - 16)).astype(np.int64)
            out: list[tuple] = [((task + number) % parts, name, facts, *[b""] * 4)]
            cuts, common_cuts = np.searchsorted(part, np.arange(parts + 1)), np.searchsorted(common_part, np.arange(parts + 1))
            for p in range(parts):
                a, b = cuts[p], cuts[p + 1]
                if a == b:
                    continue
                first = np.concatenate(([True], row[a + 1 : b] != row[a : b - 1]))
                own, at = row[a:b][first], np.cumsum(first) - 1
                known = np.bincount(at[twice[a:b]], minlength=len(own))
                sent = np.bincount(at, minlength=len(own)) - known
                tokens = np.concatenate((token[a:b][~twice[a:b]], common[common_cuts[p] : common_cuts[p + 1]]))
                out.append((p, name, None, own.astype("<i4").tobytes(), sent.astype("<i4").tobytes(), known.astype("<i4").tobytes(), _bytes6(tokens).tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), *[pa.binary()] * 5))], ["part", "block", "facts", "texts", "sent", "known", "tokens"])

    return run


def _shared_counts(group: pa.Table) -> pa.Table:
    """For one fragment of all texts: how many of each text's n-grams another text has too."""
    columns = {n: group.column(n).to_pylist() for n in ("sent", "known", "tokens")}
    sizes = np.array([len(t) // 6 for t in columns["tokens"]])
    tokens = np.zeros((int(sizes.sum()), 8), np.uint8)
    tokens[:, :6] = np.frombuffer(b"".join(columns.pop("tokens")), np.uint8).reshape(-1, 6)
    flat = tokens.view("<u8").ravel()
    order = np.argsort(flat)
    ranked = flat[order]
    twin = np.zeros(len(flat), bool)
    equal = ranked[1:] == ranked[:-1]
    twin[order[1:][equal]] = True
    twin[order[:-1][equal]] = True
    out, at = [], 0
    for i, size in enumerate(sizes):
        sent, known = np.frombuffer(columns["sent"][i], "<i4"), np.frombuffer(columns["known"][i], "<i4")
        rows = np.repeat(np.arange(len(sent)), sent)
        # tokens stand in order of their text within the fragment
        out.append((np.bincount(rows, weights=twin[at : at + len(rows)], minlength=len(sent)).astype("<i4") + known).tobytes())
        at += size
    return pa.table({"block": group.column("block"), "facts": group.column("facts"), "texts": group.column("texts"), "shared": pa.array(out, pa.binary())})


def _summed(group: pa.Table) -> pa.Table:
    """The facts of one block's texts, and their shared n-grams summed over all fragments."""
    facts = np.frombuffer(b"".join(f for f in group.column("facts").to_pylist() if f), "<i8").reshape(len(_FACTS), -1)
    texts, shared = (np.frombuffer(b"".join(group.column(name).to_pylist()), "<i4") for name in ("texts", "shared"))
    return pa.table(dict(zip(_FACTS, facts)) | {"shared": np.bincount(texts, weights=shared, minlength=facts.shape[1]).astype(np.int64)})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        row, token, _ = _shingles(block)
        ends = np.searchsorted(row, np.arange(len(block.offsets)))
        lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(token.astype(np.int64))).cast(pa.list_(pa.int64()))
        yield pa.record_batch([block.rows.column(0), lists], ["doc_id", "tokens"])


def _first_tokens(frequency: np.ndarray):
    """The first fifth of each set by (bucket frequency, hash): any two similar sets have one in common there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            token = lists.flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((token, frequency[token >> (TOKEN_BITS - FREQUENCY_BITS)], row))
            rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = rank < (sizes + (-PERCENT * sizes // 100) + 1)[row]
            ids = batch.column(0).to_numpy()
            yield pa.record_batch([pa.array(token[order][keep]), pa.array(ids[row[keep]]), pa.array(sizes[row[keep]]), pa.array(rank[keep])], ["token", "doc_id", "n", "rank"])

    return run


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, na, nb) that link, by overlaps counted per fragment and summed."""
    piece = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda p: F.filter("tokens", lambda t: F.shiftright(t, TOKEN_BITS - 2) == p))
    pieces = sets.select("doc_id", F.posexplode(piece).alias("piece", "part"))
    left = pairs.join(pieces.select(F.col("doc_id").alias("a"), "piece", F.col("part").alias("pa")), "a")
    both = left.join(pieces.select(F.col("doc_id").alias("b"), "piece", F.col("part").alias("pb")), ["b", "piece"])
    sums = both.groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("pa", "pb"))).alias("common"))
    return sums.where(100 * F.col("common") >= PERCENT * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _may_link(na: str, nb: str, ra: str, rb: str) -> Column:
    """Whether sets of these sizes may link if their first common n-gram has these ranks (from 0).

    All n-grams before it are missing from the other set, and either set may miss no more than its size less the least overlap.
    """
    least = F.ceil(PERCENT * (F.col(na) + F.col(nb)) / F.lit(100 + PERCENT) - 0.000001)
    return (100 * F.least(na, nb) >= PERCENT * F.greatest(na, nb)) & (F.col(ra) <= F.col(na) - least) & (F.col(rb) <= F.col(nb) - least)


def _pairs_with_head(firsts: DataFrame) -> DataFrame:
    """One pair for each text: with the text that heads most of its first tokens (the smallest id that has them)."""
    heads = firsts.groupBy("token").agg(F.min(F.struct("doc_id", "n", "rank")).alias("head"), F.count("*").alias("times")).where("times > 1")
    led = firsts.join(heads, "token").where(F.col("doc_id") != F.col("head.doc_id")).where(_may_link("n", "head.n", "rank", "head.rank"))
    best = led.groupBy("doc_id", "n", F.struct("head.doc_id", "head.n").alias("head")).count().groupBy("doc_id", "n").agg(F.max_by("head", F.struct("count", -F.col("head.doc_id"))).alias("head"))
    return best.select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("head.n").alias("na"), F.col("n").alias("nb"))


def _size_step(n: Column) -> Column:
    return F.floor(F.log(n) * SIZES_PER_E)


def _pairs_across(firsts: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that share a first token but no component.

    A text whose rank for the token is r can link with a larger one of at most 1.25 n - 2.25 r n-grams, so texts
    meet by token and size, the smaller one at all sizes it may link with. Texts that share a
    passage but differ too much to link have its n-grams at later ranks and don't meet. A token's largest component
    is only compared with the others.
    """
    rows = firsts.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    groups = rows.groupBy("token", "component").count().groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    mixed_rows = rows.join(groups.where("groups > 1"), "token").withColumn("is_main", F.col("component") == F.col("main"))
    most = F.floor((5 * F.col("n") - 9 * F.col("rank")) / 4) + 1
    smaller = mixed_rows.withColumn("most", most).where("most >= n").select(
        "token", F.explode(F.sequence(_size_step(F.col("n")), _size_step(F.col("most")))).alias("step"),
        F.col("doc_id").alias("x"), F.col("n").alias("nx"), F.col("rank").alias("rx"), F.col("component").alias("cx"), "is_main")
    larger = mixed_rows.select(
        "token", _size_step(F.col("n")).alias("step"), F.col("doc_id").alias("y"), F.col("n").alias("ny"), F.col("rank").alias("ry"), F.col("component").alias("cy"), "is_main")
    meet = [
        smaller.where("NOT is_main").drop("is_main").join(larger.drop("is_main"), ["token", "step"]),
        smaller.where("is_main").drop("is_main").join(larger.where("NOT is_main").drop("is_main"), ["token", "step"]),
    ]
    found = meet[0].unionByName(meet[1]).where("cx <> cy AND (nx < ny OR nx = ny AND x < y)").where(_may_link("nx", "ny", "rx", "ry"))
    a_first = F.col("x") < F.col("y")
    return found.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
        F.when(a_first, F.col("nx")).otherwise(F.col("ny")).alias("na"), F.when(a_first, F.col("ny")).otherwise(F.col("nx")).alias("nb"),
    ).distinct()


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_words, text_mark) for each document: component_id is the smallest id that links lead to.

    n_words and text_mark (the text's ``xxhash64``) spare callers another pass over the texts.
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_mark"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // FRAGMENT_BYTES)
    rows = texts.mapInArrow(_fragments(parts), "part int, block long, facts binary, texts binary, sent binary, known binary, tokens binary")
    shared = rows.groupBy("part").applyInArrow(_shared_counts, "block long, facts binary, texts binary, shared binary")
    marks = kept(shared.groupBy("block").applyInArrow(_summed, ", ".join(f"{name} long" for name in (*_FACTS, "shared"))))
    open_sets = marks.where((F.col("n_shingles") > 0) & (F.col("shared") * 100 >= F.col("n_shingles") * PERCENT))
    classes = kept(open_sets.groupBy("n_shingles", "mark1", "mark2").agg(F.min("doc_id").alias("class_id")))
    size = classes.count()
    chosen = classes.select(F.col("class_id").alias("doc_id"))
    if size * 8 <= BROADCAST_BYTES:
        chosen = F.broadcast(chosen)
    sets = kept(texts.join(chosen, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, tokens array<long>"))

    counts = sets.select(F.explode("tokens").alias("token")).select(F.shiftright("token", TOKEN_BITS - FREQUENCY_BITS).alias("bucket")).groupBy("bucket").count().toArrow()
    frequency = np.zeros(1 << FREQUENCY_BITS, np.int64)
    frequency[counts.column("bucket").to_numpy()] = counts.column("count").to_numpy()
    firsts = kept(sets.mapInArrow(_first_tokens(frequency), "token long, doc_id long, n long, rank long"))
    first_pairs = kept(_pairs_with_head(firsts))
    links = kept(_similar(first_pairs, sets))
    components = component_ids(links)
    rest = _pairs_across(firsts, components).join(first_pairs.select("a", "b"), ["a", "b"], "left_anti")
    more = kept(_similar(rest, sets))
    if not more.isEmpty():
        components = component_ids(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    named = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "n_shingles", "mark1", "mark2", F.coalesce("component", "class_id").alias("component_id"))
    found = marks.where("n_shingles > 0").join(named, ["n_shingles", "mark1", "mark2"], "left")
    empty = marks.where("n_shingles = 0").withColumn("component_id", F.lit(None).cast("long"))
    every = found.select(*marks.columns, "component_id").unionByName(empty)
    return every.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "n_words", "text_mark")


def row_key() -> Column:
    """The ``doc_id`` of a row or, where it is null, a number from 2^62 on that its ``text`` decides."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` less all but the smallest id of each near-duplicate class, with one row for each kept id and text.

    Rows without an id take part too. They come after all ids, so one stays only where no row with an id is alike.
    """
    classes = near_duplicate_classes(documents.select(row_key().alias("doc_id"), "text"))
    ids = classes.groupBy("doc_id").agg(F.count("*").alias("times"), F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    first = kept(ids.where("first").select(F.col("doc_id").alias("key"), "times"))
    # Both joins read the same columns of the documents, so that Spark shuffles the texts for them once.
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    once = rows.join(first.where("times = 1"), "key", "left_semi").select("row.*")
    # Only repeated ids send their texts through another shuffle, one row from each task.
    repeated = rows.join(first.where("times > 1"), "key", "left_semi").groupBy("key", F.xxhash64("row.text")).agg(F.min("row").alias("row"))
    return once.unionByName(repeated.select("row.*"))
