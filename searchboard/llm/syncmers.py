"""Document fingerprints from closed syncmers, with built-in functions only.

A text is read as a sequence of words. Of every ``K_WORDS`` consecutive words
(a k-mer), the hashes of its inner runs of ``S_WORDS`` words are compared; the
k-mer is kept when the smallest of them stands at its first or last place.
Whether a k-mer is kept depends on its own words alone, so a passage yields
the same anchors wherever it stands, and an edit changes only the anchors that
overlap it. ``closed_syncmers`` gives all anchors with their positions, and
``shared_passages`` finds where two texts hold the same words, however long they
are, from anchors that keep a constant distance. A fingerprint sums a text up in
its ``SKETCH_SIZE`` smallest anchor hashes, which estimate the Jaccard likeness
of two texts' anchors.

Everything is a column expression over one row: no shuffle, no state. Case is
kept and white space only separates words. A null or blank text has the
fingerprint ``''``; a text of fewer than ``K_WORDS`` words has one anchor, its
whole word sequence. Equal texts have equal fingerprints. Words of over
``LONGEST_WORD`` characters, as in scripts without spaces, are read as their
runs of ``PIECE`` characters, one beginning at each character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K_WORDS = 5
S_WORDS = 2
LONGEST_WORD = 40
PIECE = 4
LARGEST_GAP = 2 * K_WORDS
LEAST_PASSAGE = 20
SKETCH_SIZE = 64
HEX_DIGITS = 8
SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    def runs(characters: Column) -> Column:
        return F.transform(characters, lambda c, i: F.concat_ws("", c, *(F.get(characters, i + j) for j in range(1, PIECE))))

    def cut(words: Column) -> Column:
        parts = F.transform(words, lambda w: F.when(F.length(w) > LONGEST_WORD, _let(F.split(w, ""), runs)).otherwise(F.array(w)))
        return F.when(F.exists(words, lambda w: F.length(w) > LONGEST_WORD), F.flatten(parts)).otherwise(words)

    return _let(F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != ""), cut)


def _anchors(inner: Column) -> Column:
    """Closed syncmers as (position, anchor) from the hashes of all inner word pairs."""
    places = K_WORDS - S_WORDS + 1

    def anchor(first: Column, i: Column) -> Column:
        middle = [F.get(inner, i + j) for j in range(1, places - 1)]
        last = F.get(inner, i + (places - 1))
        closed = F.least(first, last) <= F.least(*middle)
        return F.when(last.isNotNull() & closed, F.struct(i.alias("position"), F.xxhash64(first, *middle[1:], last).alias("anchor")))

    return F.filter(F.transform(inner, anchor), lambda a: a.isNotNull())


def closed_syncmers(text: Column) -> Column:
    """The anchors of ``text``: an array of (position of the first word, from 0; anchor hash)."""

    def of_words(words: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(F.array_join(words, " ")).alias("anchor")))
        pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
        return (
            F.when(F.size(words) == 0, F.slice(whole, 1, 0))
            .when(F.size(words) < K_WORDS, whole)
            .otherwise(_let(F.slice(pairs, F.lit(1), F.size(words) - 1), _anchors))
        )

    return _let(_words(text), of_words)


def fingerprint(text: Column) -> Column:
    """The smallest anchor hashes of ``text`` in ascending order, as fixed-width lowercase hex."""
    return summary(closed_syncmers(text))


def summary(anchors: Column) -> Column:
    """The fingerprint of a text from its anchors, where a column holds them already."""
    short = F.transform(anchors, lambda a: F.shiftrightunsigned(a["anchor"], 64 - 4 * HEX_DIGITS))
    smallest = F.slice(F.sort_array(F.array_distinct(short)), 1, SKETCH_SIZE)
    return F.array_join(F.transform(smallest, lambda a: F.lower(F.lpad(F.hex(a), HEX_DIGITS, "0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two fingerprints; two empty ones are alike."""

    def parts(mark: Column) -> Column:
        return F.regexp_extract_all(mark, F.lit(f".{{{HEX_DIGITS}}}"), F.lit(0))

    def of_both(pair: Column) -> Column:
        smallest = F.slice(F.sort_array(F.array_union(pair["l"], pair["r"])), 1, SKETCH_SIZE)
        shared = F.size(F.array_intersect(F.array_intersect(smallest, pair["l"]), pair["r"]))
        return shared / F.size(smallest)

    return (
        F.when(left == right, F.lit(1.0))
        .when((left == "") | (right == ""), F.lit(0.0))
        .otherwise(_let(F.struct(parts(left).alias("l"), parts(right).alias("r")), of_both))
    )


def shared_passages(left: Column, right: Column, least_words: int = LEAST_PASSAGE) -> Column:
    """Passages that two texts share, from their anchors: an array of (start, other_start, words), longest first.

    Places count words from 0. Anchors that both texts hold at the same distance, with at most
    ``LARGEST_GAP`` words between neighbours, form one passage, so single replaced words don't end it. Of a
    passage that a text repeats, the left text's last copy is matched with the right text's first. Takes one
    sort of both texts' anchors; passages of fewer than ``least_words`` words are left out.
    """

    def tagged(anchors: Column, side: int) -> Column:
        return F.transform(anchors, lambda a: F.struct(a["anchor"].alias("anchor"), F.lit(side).alias("side"), a["position"].alias("at")))

    def matches(anchors: Column) -> Column:
        def match(a: Column, i: Column) -> Column:
            b = F.get(anchors, i + 1)
            return F.when((a["anchor"] == b["anchor"]) & (a["side"] < b["side"]), F.struct((b["at"] - a["at"]).alias("offset"), a["at"].alias("at")))

        return F.sort_array(F.filter(F.transform(anchors, match), lambda m: m.isNotNull()))

    def passages(found: Column) -> Column:
        def first(m: Column, i: Column) -> Column:
            before = F.get(found, i - 1)
            goes_on = (i > 0) & (before["offset"] == m["offset"]) & (m["at"] - before["at"] <= LARGEST_GAP)
            return F.when(~F.coalesce(goes_on, F.lit(False)), i)

        def between(firsts: Column) -> Column:
            def passage(i: Column, j: Column) -> Column:
                start, end = F.get(found, i), F.get(found, F.coalesce(F.get(firsts, j + 1), F.size(found)) - 1)
                words = end["at"] - start["at"] + K_WORDS
                return F.struct(words.alias("words"), start["at"].alias("start"), (start["at"] + start["offset"]).alias("other_start"))

            return F.transform(firsts, passage)

        return _let(F.filter(F.transform(found, first), lambda i: i.isNotNull()), between)

    both = F.sort_array(F.concat(tagged(left, 0), tagged(right, 1)))
    long = F.filter(_let(_let(both, matches), passages), lambda p: p["words"] >= least_words)
    return F.transform(F.sort_array(long, asc=False), lambda p: F.struct(p["start"].alias("start"), p["other_start"].alias("other_start"), p["words"].alias("words")))
