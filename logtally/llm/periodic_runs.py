"""Loops in texts: stretches of words that repeat with a short period.

A run is a stretch of words with smallest period q, at least ``REPEATS`` periods and
``LEAST_WORDS`` words long, that no neighbouring word extends.  Runs are read off a
suffix automaton.  Its suffix links form a tree in which the prefixes of a text are
walked in order, as by the access step of a link-cut tree: each appended word takes the
path from its prefix to the root and marks it with its own place.  A segment of that
path that bears an earlier mark is a string that ended there last.  If the distance to
that place is no longer than the string, the two overlap or touch, and together they
are periodic.

Only stretches that can hold a run go through the automaton.  Inside a run, each three
words occurred at most one period before, so stretches without enough such places are
left out beforehand.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import hex_sha256
from logtally.llm.words import as_bytes, hash_words, inside, mix, text_batches, window_hashes

REPEATS = 4
LEAST_WORDS = 6
RUN = "struct<start: long, length: long, period: long>"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: each state's longest length, its link, and the prefixes' states.

    State 0 is the start.  Most states lead to one next state only; dictionaries hold
    what goes beyond that.
    """
    length, link, prefixes = [0], [-1], []
    word_out, next_out, more = [-1], [0], {}
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        word_out.append(-1)
        next_out.append(0)
        at, met = last, -1
        while at >= 0:
            known = word_out[at]
            if known == word:
                met = next_out[at]
                break
            if known < 0:
                word_out[at], next_out[at] = word, new
            elif at not in more:
                more[at] = {word: new}
            elif word in more[at]:
                met = more[at][word]
                break
            else:
                more[at][word] = new
            at = link[at]
        if met >= 0:
            if length[at] + 1 == length[met]:
                link[new] = met
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[met])
                word_out.append(word_out[met])
                next_out.append(next_out[met])
                if met in more:
                    more[copy] = dict(more[met])
                link[met] = link[new] = copy
                while at >= 0:
                    if word_out[at] == word:
                        if next_out[at] != met:
                            break
                        next_out[at] = copy
                    elif more[at][word] == met:
                        more[at][word] = copy
                    else:
                        break
                    at = link[at]
        prefixes.append(new)
        last = new
    return length, link, prefixes


class MarkedPaths:
    """The suffix-link tree cut into paths whose states share one mark, each a splay tree.

    Only the root of a splay tree holds the mark.  State 0 takes no part.
    """

    def __init__(self, link: list[int]):
        self.up = link[:]
        self.up[0] = 0
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.mark = [-1] * len(link)

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        if not p or (left[p] != x and right[p] != x):
            return
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._turn(p)
            elif inner:
                self._turn(x)
            self._turn(x)

    def _turn(self, x: int) -> None:
        """Rotate ``x`` above its parent; a mark moves with the root."""
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            self.mark[x] = self.mark[p]

    def access(self, state: int, place: int) -> list[tuple[int, int]]:
        """Mark the path from ``state`` to the root with ``place``.

        Returns the deepest state and former mark of each segment that had one.
        """
        up, right, mark = self.up, self.right, self.mark
        met, below, x = [], 0, state
        while x:
            self._splay(x)
            if mark[x] >= 0:
                met.append((x, mark[x]))
            if right[x]:
                mark[right[x]] = mark[x]
            right[x] = below
            below, x = x, up[x]
        self._splay(state)
        mark[state] = place
        return met


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of numbered words."""
    length, link, prefixes = suffix_links(words)
    paths, end = MarkedPaths(link), {}
    for place, state in enumerate(prefixes):
        for deepest, before in paths.access(state, place):
            period, shared = place - before, length[deepest]
            if shared >= (REPEATS - 1) * period and shared + period >= LEAST_WORDS:
                end[place + 1 - shared - period, period] = place + 1
    return sorted((start, stop - start, period) for (start, period), stop in end.items())


def stretches(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of the texts' words that hold all of their runs; most texts have none.

    ``first`` has the index of each text's first word, and the total at the end.
    """
    three = window_hashes(words, 3)
    if not len(three):
        return []
    text = np.searchsorted(first, np.arange(len(three)), "right").astype(np.uint64)
    three = mix(three + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(three, kind="stable")
    same = np.flatnonzero(three[order[1:]] == three[order[:-1]])
    back = np.full(len(three), len(words) + 1, np.int64)
    back[order[same + 1]] = order[same + 1] - order[same]
    back[~inside(first, 3)] = len(words) + 1
    # Only places that repeat something matter from here on.
    places = np.flatnonzero(back <= len(words))
    found, least = [], 1
    while len(places) and REPEATS * least <= np.diff(first).max():
        most = 2 * least - 1
        near = places[back[places] <= most]
        need = max(LEAST_WORDS, REPEATS * least) - least - 2
        cut = np.flatnonzero(np.diff(near) != 1) + 1
        begin, stop = np.append(0, cut), np.append(cut, len(near))
        for a, b in zip(begin[stop - begin >= need], stop[stop - begin >= need]):
            own = first[np.searchsorted(first, near[a], "right") - 1]
            found.append((max(int(near[a]) - most, int(own)), int(near[b - 1]) + 3))
        least *= 2
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in text_batches(batches):
        texts = as_bytes(batch["text"])
        words, first, _, _ = hash_words(texts)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, stop in stretches(words, first):
            number = int(np.searchsorted(first, start, "right")) - 1
            _, small = np.unique(words[start:stop], return_inverse=True)
            runs[number] += [(start - int(first[number]) + s, n, q)
                             for s, n, q in runs_of(small.tolist())]
        kept = []
        for text, own in zip(texts, runs):
            parts = text.split()
            if own:
                keep = np.ones(len(parts), bool)
                for start, length, period in own:
                    keep[start + period:start + length] = False
                parts = [parts[i] for i in np.flatnonzero(keep)]
            kept.append(b" ".join(parts).decode("utf-8", "surrogatepass"))
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "runs": [
            [dict(zip(("start", "length", "period"), run)) for run in sorted(own)]
            for own in runs], "collapsed": kept})


def collapsed_loops(docs: DataFrame) -> DataFrame:
    """The loops of each text and the text without them: ``doc_id, runs, collapsed``.

    ``runs`` has ``start`` (word number, from 0), ``length`` and ``period`` of each run in
    words, by start and then period.  ``collapsed`` has the words joined by one space,
    without those that some run holds after its first period.  One row for each row of
    ``docs``, repeated rows and ids included; a missing text has no runs and gives an
    empty one.  Other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        _collapse, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of loops, the one repeated most often, and digests of all.

    ``exponent_milli`` is a thousand times length by period, rounded down.  Of equally
    repeated loops the first counts, then the one with the smallest period.
    """
    found = collapsed_loops(docs)
    strongest = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                        strongest.alias("top"), hex_sha256(listed).alias("runs_sha256"),
                        hex_sha256(F.col("collapsed")).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
