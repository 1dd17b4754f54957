"""Scoring texts with a Katz backoff bigram model trained on the corpus itself.

Tokens are the lower-cased words of a text and one end mark; the first word
follows a start mark. With r the count of a pair (h, w) in the training texts
and c(h) the count of h:

* seen:    P(w | h) = d_r * r / c(h), with Good-Turing discounts d_r
* unseen:  P(w | h) = alpha(h) * P(w), alpha(h) such that P(. | h) sums to exactly 1
* P(w) is discounted likewise; what is left is the chance of a word never seen.

Every word of the training texts is in the model. The ``LISTED`` most frequent
ones are known to all tasks and travel as 16-bit numbers, other words as 64-bit
hashes; this changes the cost and not the scores.

Pairs are counted in partitions: by the second word where that isn't listed, else
by the history. Histories with over ``HOT_SHARE`` of all tokens are spread by the
next word. Each partition returns, for each text, how often pairs of each count
occur and which pairs are unseen. Backoff weights of listed histories pass through
the Spark driver, a table of fixed size; those of all others are worked out
and applied in a second set of partitions, by history.

A null or blank text is just its end mark. Without training texts every word is
unknown. Repeated rows are scored, and counted, each for itself; rows without an
id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.llm.components import kept
from searchboard.llm.text_blocks import Block, blocks

LISTED = 65_000
MOST_DISCOUNTED = 5
#: Counts above that give up this much, so that every history can back off.
LEAST_DISCOUNT = 0.001
HOT_SHARE = 1 / 500
TOKENS_PER_PART = 4_000_000
START, END = np.uint64(1), np.uint64(2)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and row of each token and whether it is its row's first; each row ends with the end mark."""
    words, row = block.words()
    n = len(block.offsets) - 1
    ends = np.cumsum(np.bincount(row, minlength=n)).astype(np.int64)
    words, row = np.insert(words, ends, END), np.insert(row, ends, np.arange(n))
    return words, row, np.concatenate(([True], row[1:] != row[:-1]))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words, row, _ = _tokens(block)
        seen, times = np.unique(words[~block.column("held_out").astype(bool)[row]], return_counts=True)
        yield pa.record_batch([pa.array(seen.view(np.int64)), pa.array(times)], ["word", "times"])


def discounts(numbers: np.ndarray) -> np.ndarray:
    """Good-Turing discounts d_1 .. d_k, then that of all larger counts, from the numbers of types seen 1 .. k + 1 times.

    Where a small corpus gives no value between 0 and 1, r / (r + 1) is used.
    """
    k = MOST_DISCOUNTED
    out = np.array([r / (r + 1) for r in range(1, k + 1)] + [1 - LEAST_DISCOUNT])
    top = (k + 1) * numbers[k] / numbers[0] if numbers[0] else 1
    for r in range(1, k + 1):
        if numbers[r - 1] and top < 1:
            share = ((r + 1) * numbers[r] / (r * numbers[r - 1]) - top) / (1 - top)
            out[r - 1] = share if 0 < share < 1 else out[r - 1]
    return out


class Vocabulary:
    """The listed words (sorted hashes) with their counts, and the chance of any word by its count.

    Listed words are numbered by place; the next two numbers, ``other`` and
    ``start``, stand for all words that aren't listed and for the start mark.
    ``types`` are the numbers of words seen 1 .. k + 1 times and more often, and ``tokens`` the
    tokens of words seen 1 .. k times and more often.
    """

    def __init__(self, words: np.ndarray, times: np.ndarray, total: int, types: np.ndarray, tokens: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, times = words[order], times[order]
        self.other, self.start = len(words), len(words) + 1
        self.total, self.types = total, int(types.sum())
        self.cut = discounts(types)
        self.unknown = 1 - float(self.cut @ tokens) / total if total else 1.0
        # What depends on another word's count is added where that count is known, so its entries are neutral here.
        self.counts = np.concatenate((times, [1, int(times[self.words == END].sum())]))
        self.chance = np.concatenate((self.chances(times), [1, 1]))
        self.hot = self.counts > max(total, 1) * HOT_SHARE

    def numbers(self, words: np.ndarray) -> np.ndarray:
        if not self.other:
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), self.other - 1)
        return np.where(self.words[at] == words, at, self.other)

    def chances(self, times: np.ndarray) -> np.ndarray:
        """P(w) of words seen so many times."""
        level = np.clip(times, 1, MOST_DISCOUNTED + 1).astype(np.int64) - 1
        return np.where(times > 0, self.cut[level] * times / max(self.total, 1), self.unknown)


SENT = "part int, block long, texts int, head binary, held binary, own binary, sizes binary, pairs binary, rest_rows binary, histories binary, words binary"
_HEAD = np.dtype([("id", "<i8"), ("held", "?"), ("tokens", "<i8"), ("known", "<i8"), ("base", "<f8"), ("history", "<f8")])


def _by_part(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """The places that belong to each part, in order."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _sent(voc: Vocabulary, parts: int):
    """Each block's tokens by partition: pairs of listed words as numbers, the rest as hashes of history and word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for order_in_task, block in enumerate(blocks(batches)):
            words, row, first = _tokens(block)
            number = voc.numbers(words)
            histories, before = np.concatenate(([START], words[:-1])), np.concatenate(([0], number[:-1]))
            histories[first], before[first] = START, voc.start
            n = len(block.offsets) - 1
            rare = number == voc.other

            def sums(values: np.ndarray) -> np.ndarray:
                return np.bincount(row, weights=values, minlength=n)

            head = np.zeros(n, _HEAD)
            head["id"], head["held"] = block.column("doc_id"), block.column("held_out")
            head["tokens"], head["known"] = np.bincount(row, minlength=n), sums(~rare)
            head["base"] = sums(np.where(rare, 0, np.log10(voc.counts[number] + 0.1)))
            head["history"] = sums(np.log10(np.maximum(voc.counts[before], 1)))
            held = head["held"].tobytes()
            name = (TaskContext.get().partitionId() << 32) + order_in_task

            apart = rare | (before == voc.other)
            listed_at, rest_at = np.flatnonzero(~apart), np.flatnonzero(apart)
            h, w = before[listed_at].astype(np.uint32), number[listed_at].astype(np.uint32)
            pair = (h << np.uint32(16)) | w
            spread = np.where(voc.hot[h], pair, h).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            listed = _by_part(((spread >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), parts)
            rest = _by_part((np.where(rare, words, histories)[rest_at] % np.uint64(parts)).astype(np.int64), parts)
            home = name % parts
            out = []
            for p in range(parts):
                here, there = listed[p], rest_at[rest[p]]
                if len(here) or len(there) or p == home:
                    own, sizes = np.unique(row[listed_at[here]], return_counts=True)
                    out.append((p, name, n, head.tobytes() if p == home else b"", held, own.astype("<u2").tobytes(), sizes.astype("<u4").tobytes(),
                                pair[here].astype("<u4").tobytes(), row[there].astype("<u2").tobytes(), histories[there].tobytes(), words[there].tobytes()))
            kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 8]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], [x.split()[0] for x in SENT.split(", ")])

    return run


TEXT_SUMS = "block long, texts int, head binary, seen binary, sums binary, unseen_rows binary, unseen binary"
LISTED_HISTORIES = "history int, numbers array<double>"
OTHER_HISTORIES = "part int, blocks binary, sizes binary, rows binary, asked binary, found binary, trained binary, times binary, chances binary"
_SUMS = np.dtype([("large", "<f8"), ("base", "<f8"), ("known", "<f8")])


def _table(columns: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    named = [c.split() for c in columns.split(", ")]
    return pa.table([pa.array(c, kinds[t]) for c, (_, t) in zip(list(zip(*rows)) or [[]] * len(named), named)], [n for n, _ in named])


def _counted(voc: Vocabulary, parts: int):
    """Counts one partition. Its rows are of three kinds, each with its own columns.

    Sums for the texts of a block; numbers of a listed history's pairs by
    count (``other`` sums up all that aren't listed); and, for a second
    partition, trained pairs of other histories with the tokens that ask for them.
    """

    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()

        def read(name: str, kind: str) -> list[np.ndarray]:
            return [np.frombuffer(r[name], kind) for r in rows]

        pairs, held = read("pairs", "<u4"), read("held", "?")
        text = [np.repeat(o, s).astype(np.int64) for o, s in zip(read("own", "<u2"), read("sizes", "<u4"))]
        training = np.concatenate([~h[t] for h, t in zip(held, text)])
        distinct, number = np.unique(np.concatenate(pairs), return_inverse=True)
        times = np.bincount(number, weights=training, minlength=len(distinct)).astype(np.int64)

        rest_text = [r.astype(np.int64) for r in read("rest_rows", "<u2")]
        rest_training = np.concatenate([~h[t] for h, t in zip(held, rest_text)])
        histories, words = np.concatenate(read("histories", "<u8")), np.concatenate(read("words", "<u8"))
        before, word = voc.numbers(histories), voc.numbers(words)
        before[histories == START] = voc.start
        rare = word == voc.other
        _, same = np.unique(words, return_inverse=True)
        word_times = np.where(rare, np.bincount(same, weights=rest_training)[same] if len(same) else 0, voc.counts[word])
        chance = voc.chances(word_times)
        _, first, same = np.unique(histories * np.uint64(3) + words, return_index=True, return_inverse=True)
        rest_times = np.bincount(same, weights=rest_training, minlength=len(first)).astype(np.int64)
        rest_here = rest_times[same]
        new_rest = rest_here == 0
        # An unseen word after a listed history: its own chance is in the sums, the history's weight is still to come.
        large = np.where(new_rest, np.log10(chance), 0)
        base, known = np.where(rare, np.log10(word_times + 0.1), 0), rare & (word_times > 0)

        out = []
        at = rest_at = 0
        for r, p, t, q in zip(rows, pairs, text, rest_text):
            n, rest = r["texts"], slice(rest_at, rest_at + len(q))
            here = np.concatenate((times[number[at : at + len(p)]], rest_here[rest]))
            at, rest_at = at + len(p), rest_at + len(q)
            level, both = np.minimum(here, MOST_DISCOUNTED + 1), np.concatenate((t, q))
            seen = np.bincount(level * n + both, minlength=(MOST_DISCOUNTED + 2) * n)[n:]
            sums = np.zeros(n, _SUMS)
            sums["large"] = np.bincount(both, weights=np.where(level > MOST_DISCOUNTED, np.log10(np.maximum(here, 1)), 0), minlength=n) + np.bincount(q, weights=large[rest], minlength=n)
            sums["base"], sums["known"] = np.bincount(q, weights=base[rest], minlength=n), np.bincount(q, weights=known[rest], minlength=n)
            new, backed = here[: len(p)] == 0, new_rest[rest] & (before[rest] != voc.other)
            half_known = (before[rest][backed].astype("<u4") << np.uint32(16)) | np.uint32(voc.other)
            out.append((r["block"], n, r["head"], seen.astype("<u4").tobytes(), sums.tobytes(),
                        np.concatenate((t[new], q[backed])).astype("<u2").tobytes(), np.concatenate((p[new], half_known)).astype("<u4").tobytes()))

        trained, rest_trained = times > 0, first[rest_times > 0]
        pair_times = np.concatenate((times[trained], rest_times[rest_times > 0]))
        history, where = np.unique(np.concatenate((distinct[trained] >> np.uint32(16), before[rest_trained])), return_inverse=True)
        level = np.minimum(pair_times, MOST_DISCOUNTED + 1)
        pair_chance = np.concatenate((voc.chance[(distinct[trained] & np.uint32(0xFFFF)).astype(np.int64)], chance[rest_trained]))
        weights = [*(np.where(level == r, pair_times, 0) for r in range(1, MOST_DISCOUNTED + 2)), pair_chance, pair_times == MOST_DISCOUNTED + 1]
        numbers = np.stack([np.bincount(where, weights=x, minlength=len(history)) for x in weights], axis=1)
        offsets = np.arange(len(history) + 1, dtype=np.int32) * len(weights)
        listed = pa.table({"history": pa.array(history.astype(np.int32)), "numbers": pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers.ravel()))})

        asking, told = np.flatnonzero(before == voc.other), rest_trained[before[rest_trained] == voc.other]
        source = np.repeat(np.arange(len(rows)), [len(q) for q in rest_text])
        row, names = np.concatenate(rest_text), np.array([r["block"] for r in rows], "<i8")
        asked_parts, told_parts = (_by_part((histories[x] % np.uint64(parts)).astype(np.int64), parts) for x in (asking, told))
        others = []
        for p in range(parts):
            a, b = asking[asked_parts[p]], told[told_parts[p]]
            if len(a) or len(b):
                own, sizes = np.unique(source[a], return_counts=True)
                others.append((p, names[own].tobytes(), sizes.astype("<u4").tobytes(), row[a].astype("<u2").tobytes(), histories[a].tobytes(), (~new_rest[a]).tobytes(),
                               histories[b].tobytes(), rest_here[b].astype("<u4").tobytes(), chance[b].astype("<f8").tobytes()))
        return pa.concat_tables([_table(TEXT_SUMS, out), listed, _table(OTHER_HISTORIES, others)], promote_options="default")

    return run


def _other_histories(cut: np.ndarray):
    """For one partition of histories that aren't listed: what they add to the scores of each block's texts."""

    def run(group: pa.Table) -> pa.Table:
        def read(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

        times = read("times", "<u4").astype(np.int64)
        own, at = np.unique(read("trained", "<u8"), return_inverse=True)
        asked, value = read("asked", "<u8"), np.zeros(len(read("asked", "<u8")))
        if len(own):
            total = np.bincount(at, weights=times)
            left = 1 - np.bincount(at, weights=times * cut[np.minimum(times, MOST_DISCOUNTED + 1) - 1]) / total
            backoff = left / np.maximum(1 - np.bincount(at, weights=read("chances", "<f8")), 1e-12)
            place = np.minimum(np.searchsorted(own, asked), len(own) - 1)
            value = np.where(own[place] == asked, np.where(read("found", "?"), -np.log10(total[place]), np.log10(backoff[place])), 0)
        block, row = np.repeat(read("blocks", "<i8"), read("sizes", "<u4")), read("rows", "<u2")
        out = []
        order = np.argsort(block, kind="stable")
        names, starts = np.unique(block[order], return_index=True)
        for name, some in zip(names.tolist(), np.split(order, starts[1:])):
            texts, which = np.unique(row[some], return_inverse=True)
            out.append((name, texts.tobytes(), np.bincount(which, weights=value[some]).tobytes()))
        return _table("block long, other_rows binary, other binary", out)

    return run


def _scores(voc: Vocabulary, cut: np.ndarray, backoff: np.ndarray):
    """Joins what the partitions found for the texts of one block."""
    levels = np.log10(cut) + np.log10([*range(1, MOST_DISCOUNTED + 1), 1])
    unseen_score = np.log10(np.maximum(backoff, 1e-300)) + np.log10(np.maximum(voc.counts, 1))
    chance = np.log10(voc.chance)
    all_words = np.log10(voc.total + 0.1 * (voc.types + 1))

    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        head = np.concatenate([np.frombuffer(r["head"], _HEAD) for r in rows if r["head"]])
        n = len(head)
        score, base, known = -head["history"], head["base"].copy(), head["known"].copy()
        for r in rows:
            if r["other"] is not None:
                score[np.frombuffer(r["other_rows"], "<u2")] += np.frombuffer(r["other"], "<f8")
                continue
            sums = np.frombuffer(r["sums"], _SUMS)
            score += levels @ np.frombuffer(r["seen"], "<u4").reshape(-1, n) + sums["large"]
            base += sums["base"]
            known += sums["known"].astype(np.int64)
            pair = np.frombuffer(r["unseen"], "<u4").astype(np.int64)
            score += np.bincount(np.frombuffer(r["unseen_rows"], "<u2"), weights=unseen_score[pair >> 16] + chance[pair & 0xFFFF], minlength=n)
        return pa.table({
            "doc_id": head["id"], "held_out": pa.array(head["held"]), "n_tokens": head["tokens"], "n_known": known,
            "train_tokens": np.full(n, voc.total), "base_score": base - head["tokens"] * all_words, "score": score,
        })

    return run


def backoff_weights(voc: Vocabulary, counts: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """alpha of each history from its tokens by pair count (first columns) and the summed P of its seen words (last)."""
    total = counts[:, :-1].sum(axis=1)
    left = 1 - (counts[:, :-1] @ cut) / np.maximum(total, 1)
    return np.where(total > 0, left / np.maximum(1 - counts[:, -1], 1e-12), 1.0)


def frequent_words(words: DataFrame, most: int = LISTED) -> DataFrame:
    """The end mark and the most frequent of ``words`` (word, times), fewer than ``most`` in all.

    The least count is read off a histogram of some hundred count ranges, so no word table is sorted or gathered.
    """
    span = F.floor(F.log2("times") * 16)
    least, found = None, 1
    for r in sorted(words.groupBy(span.alias("span")).count().collect(), reverse=True):
        found += r["count"]
        if found >= most:
            break
        least = r["span"]
    return words.where((F.col("word") == int(END)) | (F.lit(least is not None) & (span >= F.lit(least or 0))))


def scored_texts(documents: DataFrame, listed: int = LISTED) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for rows (doc_id, text, held_out).

    The model learns from the rows that aren't held out. ``score`` is its log10
    probability of the text and ``base_score`` that of a smoothed unigram model.
    ``listed``, at most ``LISTED``, bounds the words known to all tasks and has no effect on the scores.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text", "held_out")
    words = kept(texts.mapInArrow(_word_counts, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")))
    k = MOST_DISCOUNTED
    levels = {r["level"]: r for r in words.groupBy(F.least("times", F.lit(k + 2)).alias("level")).agg(F.count("*").alias("types"), F.sum("times").alias("tokens")).collect()}
    types, tokens = (np.array([levels[r][name] if r in levels else 0 for r in range(1, k + 3)]) for name in ("types", "tokens"))
    total = int(tokens.sum())
    top = frequent_words(words, listed).toArrow()
    voc = Vocabulary(top.column("word").to_numpy().view(np.uint64), top.column("times").to_numpy(), total, types, np.append(tokens[:k], tokens[k:].sum()))

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TOKENS_PER_PART)
    columns = ", ".join((TEXT_SUMS, LISTED_HISTORIES, OTHER_HISTORIES))
    counted = kept(texts.mapInArrow(_sent(voc, parts), SENT).groupBy("part").applyInArrow(_counted(voc, parts), columns))
    sums = [F.sum(F.col("numbers")[i]) for i in range(k + 3)]
    histories = counted.where("history IS NOT NULL").groupBy("history").agg(*sums).toArrow()
    counts = np.zeros((len(voc.counts), k + 3))
    counts[histories.column(0).to_numpy()] = np.stack([c.to_numpy() for c in histories.columns[1:]], axis=1)
    pair_numbers = np.append(counts[:, :k].sum(axis=0) / np.arange(1, k + 1), counts[:, -1].sum())
    cut = discounts(pair_numbers)
    backoff = backoff_weights(voc, counts[:, :-1], cut)
    others = counted.where("part IS NOT NULL").select(*[c.split()[0] for c in OTHER_HISTORIES.split(", ")])
    others = others.groupBy("part").applyInArrow(_other_histories(cut), "block long, other_rows binary, other binary")
    found = counted.where("block IS NOT NULL").select(*[c.split()[0] for c in TEXT_SUMS.split(", ")]).unionByName(others, allowMissingColumns=True)
    return found.groupBy("block").applyInArrow(_scores(voc, cut, backoff), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
