"""Alignment of two tokenizers over the same texts: which tokens of one cover which tokens of the other.

A byte-level BPE tokenizer (A) and a SentencePiece BPE tokenizer (B) cut each
text, with a space before it, into tokens. Where tokens of both end on the same
byte, a group ends; tokens whose bytes overlap are linked. How many documents
hold a pair of linked ids tells the usual counterpart of each id, from which
logits or embeddings can be carried over from one model to another.

Neither tokenizer joins bytes across a single space between two other
characters, so each distinct piece between such spaces is tokenized once per
task. A text longer than ``CHUNK_BYTES`` is cut into byte ranges that go to
different tasks. A range yields a ``Fragment``: the tokens of the piece that
the range before began (open prefix), the groups of all pieces inside (closed),
and the tokens of the piece that runs on into the next range (open suffix).
Joining two neighbours closes the piece between them. This is associative, so
the fragments of a text are joined in a tree, by up to ``FAN`` at a time.

A text has no tokens if it is null or empty, or if either tokenizer doesn't
keep its bytes (B reads the character U+2581 as a space). Strings of special tokens
are plain text. Repeated rows count as documents of their own, rows without an
id are kept, and only the columns doc_id and text are read. Both tokenizer files
must lie under the same path on every machine.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.llm.components import kept
from searchboard.llm.text_blocks import distinct
from searchboard.session import run_folder

CHUNK_BYTES = 1 << 16
FAN = 8
#: A unit of documents, whose link counts are looked up together, ends after so many distinct pieces or bytes of text.
UNIT_PIECES = 300_000
UNIT_BYTES = 16 << 20
DOCUMENTS_AT_ONCE = 256
#: A unit is stored in rows of at most so many bytes or pairs, since Spark holds several copies of a row and many rows at a time.
ROW_BYTES = 1 << 16
ROW_PAIRS = 1 << 12
#: Rows written or read at once.
ROWS_AT_ONCE = 128
#: Pieces are tokenized in strings of about this many characters.
ENCODED_CHARS = 4000
_CUT = re.compile(r"(?<=\S) (?=\S)")
_CODE_BITS = 32


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        # The byte-level alphabet writes printable bytes as themselves and all others, in order, from U+0100 on.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.a_size, self.b_size = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        #: Each id of A as it stands inside and at the end of its half of a group, then those of B.
        self.names = np.array([b"%d%b" % (i, mark) for size, marks in ((self.a_size, b",|"), (self.b_size, b",;")) for mark in (marks[:1], marks[1:]) for i in range(len(size))], object)

    def tokens(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a space and ``text`` by A and B; None if one of them doesn't keep its bytes."""
        whole = f" {text}"
        a, b = self.a.encode_batch_fast([whole], add_special_tokens=False)[0].ids, self.b.encode(text)
        data = whole.encode()
        same = data == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else None


@lru_cache(maxsize=2)
def tokenizers(a_path: str, b_path: str) -> Tokenizers:
    return Tokenizers(a_path, b_path)


def _summed(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in order and the sum of their times."""
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, np.concatenate(times))
    return distinct, sums


@dataclass(eq=False)
class Aligned:
    """Closed groups: their text (each ends in ``;``), the linked pairs as codes with how often each is linked, and the numbers of A tokens, B tokens and groups."""

    groups: bytes = b""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(3, np.int64))

    def then(self, *others: Aligned) -> Aligned:
        parts = (self, *others)
        return Aligned(b"".join(p.groups for p in parts), *_summed([p.pairs for p in parts], [p.times for p in parts]), sum(p.counts for p in parts))


class Pieces:
    """The alignment of each distinct piece that a task has met, by number."""

    def __init__(self, known: Tokenizers) -> None:
        self.known, self.place, self.groups = known, {}, []
        #: Numbers of pieces whose bytes a tokenizer changes.
        self.changed: set[int] = set()
        self.codes: dict[int, int] = {}
        self._counts, self._links, self._link_counts = ([] for _ in range(3))

    def learn(self, pieces: Iterable[str]) -> None:
        new = [p for p in dict.fromkeys(pieces) if p not in self.place]
        size, batch = 0, []
        for piece in new:
            # A piece that ends in white space would run into the one after it.
            if not piece or piece[-1].isspace():
                self._add([piece])
                continue
            batch.append(piece)
            size += len(piece)
            if size > ENCODED_CHARS:
                self._add(batch)
                size, batch = 0, []
        if batch:
            self._add(batch)

    def _add(self, batch: list[str]) -> None:
        tokens = self.known.tokens(" ".join(batch))
        if tokens is None and len(batch) > 1:
            for piece in batch:
                self._add([piece])
            return
        first = len(self.groups)
        self.place.update(zip(batch, range(first, first + len(batch))))
        if tokens is None:
            self.changed.add(first)
            tokens = [], []
        self.align(*tokens, np.cumsum([len(p.encode()) + 1 for p in batch]))

    def align(self, a: list[int], b: list[int], ends: np.ndarray) -> None:
        """Add the groups and links of tokens that cover the same bytes, for each piece that ends at one of ``ends``."""
        known, ids_a, ids_b = self.known, np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(known.a_size[ids_a]), np.cumsum(known.b_size[ids_b])
        common, any_end = np.intersect1d(ends_a, ends_b, assume_unique=True), distinct(np.concatenate((ends_a, ends_b)))
        # Tokens in the order of the groups' text: those of A, then those of B, group by group.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        cut_a, cut_b = np.searchsorted(ends_a, common, side="right"), np.searchsorted(ends_b, common, side="right")
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate(([0], cut_b))[group_a]] = ids_a + len(known.a_size) * (common[group_a] == ends_a)
        order[np.arange(len(b)) + cut_a[group_b]] = 2 * len(known.a_size) + ids_b + len(known.b_size) * (common[group_b] == ends_b)
        text = known.names[order].tolist()
        upto = np.stack([np.searchsorted(e, ends, side="right") for e in (ends_a, ends_b, common)], axis=1)
        cuts = (upto[:, 0] + upto[:, 1]).tolist()
        self.groups += [b"".join(text[i:j]) for i, j in zip([0, *cuts], cuts)]
        codes, place = np.unique(ids_a[np.searchsorted(ends_a, any_end)] << _CODE_BITS | ids_b[np.searchsorted(ends_b, any_end)], return_inverse=True)
        numbers = [self.codes.setdefault(code, len(self.codes)) for code in codes.tolist()]
        self._links.append(np.array(numbers, np.int32)[place])
        self._link_counts.append(np.diff(np.searchsorted(any_end, ends, side="right"), prepend=0))
        self._counts.append(np.diff(upto, axis=0, prepend=0))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each piece, codes of all pairs by number, the pairs that pieces link, and where each piece's end."""
        codes = np.fromiter(self.codes, np.int64, len(self.codes))
        return np.concatenate(self._counts), codes, np.concatenate(self._links), np.cumsum(np.concatenate(self._link_counts))

    def whole(self, pieces: list[str]) -> Aligned | None:
        """A text's alignment from those of its pieces."""
        words = [self.place[p] for p in pieces]
        if not words:
            return Aligned()
        if not self.changed.isdisjoint(words):
            return None
        counts, codes, links, ends = self.tables()
        pairs = codes[links[_spread(np.array(words), ends)[1]]]
        return Aligned(b"".join([self.groups[w] for w in words]), *_summed([pairs], [np.ones(len(pairs), np.int64)]), counts[words].sum(axis=0))


def _spread(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry that belongs to a word, the position of the word in ``words`` and of the entry; word w has those up to ``ends[w]``."""
    starts = np.concatenate(([0], ends))[words]
    sizes = ends[words] - starts
    owner = np.repeat(np.arange(len(words)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


@dataclass(eq=False)
class Fragment:
    """A byte range of a text: tokens of a piece begun before it, closed groups, tokens of a piece that runs on after it.

    A range holds the start or the end of a piece at least. ``kept`` is False once a tokenizer has changed bytes.
    """

    open_a: list[int]
    open_b: list[int]
    closed: Aligned
    next_a: list[int]
    next_b: list[int]
    kept: bool = True

    def then(self, other: Fragment, known: Tokenizers) -> Fragment:
        """This range and the one right after it as one; the order of joining doesn't matter."""
        a, b, kept_all = self.next_a + other.open_a, self.next_b + other.open_b, self.kept and other.kept
        middle = Pieces(known)
        if kept_all and a:
            middle.place[""] = 0
            middle.align(a, b, np.array([known.a_size[a].sum()]))
        closed = self.closed.then(middle.whole([*middle.place]), other.closed)
        return Fragment(self.open_a, self.open_b, closed, other.next_a, other.next_b, kept_all)


def ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """(pieces, from, to) for each range of about ``size`` bytes: the pieces it touches, and where in them it begins and ends."""
    pieces = _CUT.split(text)
    ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
    starts = np.concatenate(([0], ends[:-1]))
    bounds = np.arange(0, ends[-1], size)
    # A bound inside a piece that already has one is left out.
    touched, first = np.unique(np.searchsorted(starts, bounds, side="right") - 1, return_index=True)
    bounds = [*bounds[first].tolist(), int(ends[-1])]
    out = []
    for i, low, high in zip(touched.tolist(), bounds, bounds[1:]):
        last = int(np.searchsorted(starts, high))
        out.append((" ".join(pieces[i:last]), low - int(starts[i]), high - int(starts[i])))
    return out


def fragment(text: str, low: int, high: int, known: Tokenizers) -> Fragment:
    """The fragment of one of ``ranges``."""
    pieces = _CUT.split(text)
    sizes = [len(p.encode()) + 1 for p in pieces]
    out = Fragment([], [], Aligned(), [], [])
    if low:
        tokens = known.tokens(pieces.pop(0))
        out.kept = tokens is not None
        if tokens:
            out.open_a, out.open_b = ([t for t, s in zip(own, np.cumsum(size[own]) - size[own]) if s >= low] for own, size in zip(tokens, (known.a_size, known.b_size)))
    if sum(sizes) > high:
        tokens, room = known.tokens(pieces.pop()), high - sum(sizes[:-1])
        out.kept &= tokens is not None
        if tokens:
            out.next_a, out.next_b = ([t for t, s in zip(own, np.cumsum(size[own]) - size[own]) if s < room] for own, size in zip(tokens, (known.a_size, known.b_size)))
    inside = Pieces(known)
    inside.learn(pieces)
    closed = inside.whole(pieces)
    out.kept &= closed is not None
    out.closed = closed or Aligned()
    return out


#: The tables of a unit, kept as one record batch whose bytes are cut into rows.
_TABLES = pa.schema(
    [(name, pa.list_(pa.int64())) for name in ("doc_id", "n_a", "n_b", "n_groups")]
    + [("groups", pa.list_(pa.string()))]
    + [(name, pa.binary()) for name in ("words", "word_ends", "links", "times", "link_ends")]
)
_UNIT = pa.schema([("unit", pa.int64()), ("at", pa.int32()), ("data", pa.binary()), ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])
_UNIT_DDL = "unit long, at int, data binary, pairs array<long>, held array<long>"


class Unit:
    """Documents as lists of piece numbers, to be looked up together."""

    def __init__(self, as_text: bool) -> None:
        self.as_text, self.ids, self.groups, self.words = as_text, [], [], []

    def add(self, doc_id: int | None, words: list[int], groups: bytes) -> None:
        """A document made of the pieces with the numbers ``words``."""
        text = groups[:-1].decode() if self.as_text or not groups else hashlib.sha256(groups[:-1]).hexdigest()
        self.ids.append(doc_id)
        self.groups.append(text)
        self.words.append(np.array(words, np.int32))

    def rows(self, name: int, counts: np.ndarray, codes: np.ndarray, links: np.ndarray, link_ends: np.ndarray, times: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """The unit as rows of bounded size, from the tables of its pieces; ``times`` says how often each link counts, if not once."""
        sums, held = [], np.zeros(len(codes), np.int64)
        for at in range(0, len(self.words), DOCUMENTS_AT_ONCE):
            some = self.words[at : at + DOCUMENTS_AT_ONCE]
            row, words = np.repeat(np.arange(len(some)), [len(w) for w in some]), np.concatenate(some)
            sums.append(np.stack([np.bincount(row, counts[words, i], len(some)) for i in range(3)]).astype(np.int64))
            once = distinct(row << 32 | words)
            owner, link = _spread(once & 0xFFFFFFFF, link_ends)
            held += np.bincount(distinct((once >> 32)[owner] * len(codes) + links[link]) % max(len(codes), 1), minlength=len(codes))
        packed = (np.concatenate(self.words), np.cumsum([len(w) for w in self.words]), links, [] if times is None else times, link_ends)
        tables = [self.ids, *np.concatenate(sums, axis=1), self.groups, *(np.asarray(x, "<i4").tobytes() for x in packed)]
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, _TABLES) as writer:
            writer.write_batch(pa.record_batch([pa.array([x], f.type) for x, f in zip(tables, _TABLES)], schema=_TABLES))
        data = stream.getvalue()
        for at in range(max(-(-data.size // ROW_BYTES), -(-len(codes) // ROW_PAIRS))):
            some = slice(at * ROW_PAIRS, (at + 1) * ROW_PAIRS)
            row = [name, at, data[at * ROW_BYTES : (at + 1) * ROW_BYTES].to_pybytes(), codes[some], held[some]]
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip(row, _UNIT)], schema=_UNIT)


def _units(a_path: str, b_path: str, as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, name = tokenizers(a_path, b_path), TaskContext.get().partitionId() << 32
        unit, pieces, size = Unit(as_text), Pieces(known), 0
        pieces.learn([""])
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                rows = batch.slice(at, DOCUMENTS_AT_ONCE)
                texts = [_CUT.split(t) if t else [] for t in rows.column("text").to_pylist()]
                pieces.learn(chain.from_iterable(texts))
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), texts):
                    words = [pieces.place[p] for p in own]
                    if not pieces.changed.isdisjoint(words):
                        words = []
                    unit.add(doc_id, words, b"".join([pieces.groups[w] for w in words]))
                size += rows.column("text").nbytes
                if size > UNIT_BYTES or len(pieces.groups) > UNIT_PIECES:
                    yield from unit.rows(name, *pieces.tables())
                    unit, pieces, size, name = Unit(as_text), Pieces(known), 0, name + 1
                    pieces.learn([""])
        if unit.ids:
            yield from unit.rows(name, *pieces.tables())

    return run


_FRAGMENT_DDL = (
    "row long, at long, doc_id long, open_a array<int>, open_b array<int>, next_a array<int>, next_b array<int>, kept boolean, "
    "groups binary, pairs array<long>, times array<long>, counts array<long>"
)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = ranges(text, CHUNK_BYTES)
            columns = [[row] * len(found), range(len(found)), [doc_id] * len(found), *zip(*found)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "at", "doc_id", "text", "low", "high"])
            row += 1


def _fragment_row(row: int, at: int, doc_id: int | None, f: Fragment) -> dict:
    return {"row": row, "at": at, "doc_id": doc_id, **{k: v for k, v in vars(f).items() if k != "closed"}, **vars(f.closed)}


def _from_row(r: dict) -> Fragment:
    closed = Aligned(r["groups"], *(np.array(r[name], np.int64) for name in ("pairs", "times", "counts")))
    return Fragment(r["open_a"], r["open_b"], closed, r["next_a"], r["next_b"], r["kept"])


def _fragment_batch(rows: list[dict]) -> dict[str, pa.Array]:
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    kinds = {"row": pa.int64(), "at": pa.int64(), "doc_id": pa.int64(), "open_a": ints, "open_b": ints, "next_a": ints, "next_b": ints, "kept": pa.bool_(),
             "groups": pa.binary(), "pairs": longs, "times": longs, "counts": longs}
    return {name: pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()}


def _long_texts(documents: DataFrame, a_path: str, b_path: str, as_text: bool) -> DataFrame:
    """Units of one document each, joined from fragments that different tasks have made."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                made = fragment(r["text"], r["low"], r["high"], tokenizers(a_path, b_path))
                yield pa.RecordBatch.from_pydict(_fragment_batch([_fragment_row(r["row"], r["at"], r["doc_id"], made)]))

    def join(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["at"])
        whole = _from_row(rows[0])
        for r in rows[1:]:
            whole = whole.then(_from_row(r), tokenizers(a_path, b_path))
        return pa.table(_fragment_batch([_fragment_row(rows[0]["row"], rows[0]["at"] // FAN, rows[0]["doc_id"], whole)]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                unit, whole = Unit(as_text), _from_row(r)
                closed = whole.closed if whole.kept else Aligned()
                unit.add(r["doc_id"], [0], closed.groups)
                n = len(closed.pairs)
                yield from unit.rows(r["row"] | 1 << 62, closed.counts[None], closed.pairs, np.arange(n), np.array([n]), closed.times)

    parts = documents.mapInArrow(_ranges, "row long, at long, doc_id long, text string, low long, high long").repartition("row", "at")
    fragments = kept(parts.mapInArrow(cut, _FRAGMENT_DDL))
    last = fragments.agg(F.max("at")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("at") / FAN)).applyInArrow(join, _FRAGMENT_DDL)
        last //= FAN
    return fragments.mapInArrow(finish, _UNIT_DDL)


def _counted(unit: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of each document of a unit, given the counts of its pairs."""
    unit = unit.sort_by("at")
    tables = pa.ipc.open_stream(b"".join(unit.column("data").to_pylist())).read_all()
    row = {name: tables.column(name)[0] for name in tables.column_names}
    words, word_ends, links, times, link_ends = (np.frombuffer(row[n].as_py(), "<i4") for n in ("words", "word_ends", "links", "times", "link_ends"))
    times = times if len(times) else np.ones(len(links), np.int64)
    codes = np.concatenate([part.flatten().to_numpy() for part in unit.column("pairs").chunks])
    # Pairs come in any order; each of the unit's is there once.
    order = np.argsort(pairs.column("pair").to_numpy())[np.argsort(np.argsort(codes))]

    def per_document(value: np.ndarray) -> np.ndarray:
        for ends in (link_ends, word_ends):
            sums = np.concatenate(([0], np.cumsum(value)))
            value = np.diff(sums[np.concatenate(([0], ends))])
            value = value[words] if ends is link_ends else value
        return value

    n, best = (pairs.column(c).to_numpy()[order].astype(np.int64) for c in ("n", "best"))
    out = {name: row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups")}
    n_links = per_document(times.astype(np.int64))
    return pa.table(out | {"n_links": n_links, "n_best": per_document(best[links] * times), "count_sum": per_document(n[links] * times), "groups": row["groups"].values})


def aligned_documents(documents: DataFrame, a_path: str, b_path: str, as_text: bool = True) -> DataFrame:
    """Alignment of each of ``documents`` (doc_id, text) by tokenizer A (a JSON file) and B (a SentencePiece model).

    ``groups`` has the ids of each group, as in ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of that unless ``as_text``.
    n_links counts links, n_best those whose pair is in most documents of all pairs of its A id, and count_sum adds
    up the documents of each link's pair.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "token-alignment")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.octet_length("text") > CHUNK_BYTES, F.lit(False))
    units = texts.where(~is_long).mapInArrow(_units(a_path, b_path, as_text), _UNIT_DDL)
    units.unionByName(_long_texts(texts.where(is_long), a_path, b_path, as_text)).write.option("parquet.block.row.count.limit", ROWS_AT_ONCE).parquet(f"{folder}/units")
    units = spark.read.schema(_UNIT_DDL).parquet(f"{folder}/units")
    held = units.select("unit", F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("unit", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    held.groupBy("pair").agg(F.sum("held").alias("n")).withColumn("a", F.shiftright("pair", _CODE_BITS)).write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("pair long, n long, a long").parquet(f"{folder}/pairs")
    best = pairs.join(pairs.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = held.select(F.col("unit").alias("asked"), "pair").join(best, "pair")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return units.drop("held").groupBy("unit").cogroup(answers.groupBy("asked")).applyInArrow(_counted, columns)
