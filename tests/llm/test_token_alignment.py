"""Token alignment against a brute-force version that tokenizes whole texts."""

import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from searchboard.llm import queries, token_alignment

#: Made up for the test: white space of all kinds, control strings, scripts without spaces and a character that one tokenizer changes.
ODD_TEXTS = [
    " lead", "  two  spaces \n\n x ", "a▁b c", "<|endoftext|> </s> <0x41> x", "a  b 　 c d\u0085 e", "中文 文本没有空格 ﬁ é ① 🙂 ok", "", None, " ",
    "tab\t x\ty \r\n z", "x" * 3000, "don't we'll 's 12345 67.89 !!! ??", "\x00\x01 a \x1f b", "the cat and the dog", "the cat and the dog",
]
FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(tokens, sizes):
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(sizes[t]), t))
        at += len(sizes[t])
    return out


def brute_force(texts):
    known, links, facts = token_alignment.Tokenizers(*FILES), {}, {}
    for i, text in texts:
        tokens = known.tokens(text) if text else None
        if tokens is None:
            links[i], facts[i] = [], (0, 0, 0, "")
            continue
        a, b = _spans(tokens[0], known.a_bytes), _spans(tokens[1], known.b_bytes)
        both = {e for _, e, _ in a} & {e for _, e, _ in b}
        groups, start = [], 0
        for end in sorted(both):
            groups.append("|".join(",".join(str(t) for s, e, t in own if start <= s and e <= end) for own in (a, b)))
            start = end
        links[i] = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
        facts[i] = (len(a), len(b), len(groups), ";".join(groups))
    n, most = Counter(p for own in links.values() for p in set(own)), defaultdict(int)
    for (x, _), count in n.items():
        most[x] = max(most[x], count)
    return Counter((i, *facts[i][:3], len(own), sum(n[p] == most[p[0]] for p in own), sum(n[p] for p in own), facts[i][3]) for i, own in links.items())


@pytest.mark.parametrize("chunk", [1 << 16, 120])
def test_alignment_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(token_alignment, "FAN", 2)
    long = " ".join(f"wörd{i % 37} of{i % 5}  <|im_start|>" for i in range(60))
    texts = list(enumerate([*ODD_TEXTS, long, long + " end"]))
    rows = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS unit", "1 AS pairs")
    assert Counter(map(tuple, token_alignment.aligned_documents(rows, *FILES).collect())) == brute_force(texts)


def test_fragments_join_in_any_order():
    known = token_alignment.tokenizers(*FILES)
    text = " ".join(f"harbourmaster{i} überlegt" for i in range(30))
    a, b, c, d = (token_alignment.fragment(*r, known) for r in token_alignment.ranges(text, 250)[:4])
    left, right = a.then(b, known).then(c, known).then(d, known), a.then(b.then(c.then(d, known), known), known)
    assert left.closed.groups == right.closed.groups and left.next_a == right.next_a and any(f.open_a or f.next_a for f in (b, c))


def test_units_are_stored_in_small_rows(spark, monkeypatch):
    """Large rows would fill the memory of executors, which hold many rows at a time."""
    known = token_alignment.tokenizers(*FILES)
    unit, pieces = token_alignment.Unit(False), token_alignment.Pieces(known)
    pieces.learn(f"boats{i}" for i in range(300))
    for i in range(300):
        unit.add(i, [i, i // 2], b"")
    whole = pa.Table.from_batches(unit.rows(0, *pieces.tables()))
    monkeypatch.setattr(token_alignment, "ROW_BYTES", 1000)
    monkeypatch.setattr(token_alignment, "ROW_PAIRS", 10)
    rows = list(unit.rows(0, *pieces.tables()))
    assert max(row.nbytes for row in rows) < 1500 and len(whole) == 1
    codes = whole.column("pairs")[0].values
    answers = pa.table({"pair": codes, "n": whole.column("held")[0].values, "best": pa.array([True] * len(codes))})
    assert token_alignment._counted(pa.Table.from_batches(rows[::-1]), answers) == token_alignment._counted(whole, answers)


def test_query_digests_every_document(spark, sf0001):
    got = queries.aligned_tokenizers(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert got.where("n_links <> n_a + n_b - n_groups OR length(groups_sha256) NOT IN (0, 64)").isEmpty()


def test_empty_table(spark):
    assert token_alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).isEmpty()
