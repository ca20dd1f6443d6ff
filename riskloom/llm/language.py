"""Language of a text by cross-parsing it against labelled text of each language.

A suffix automaton of the reference text gives the longest match at each place.  The text is cut
greedily into such matches: in its own language it needs the fewest, since more of it has been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import slices, table

#: Reference text of a language: pieces of so many characters from at most so many of its texts.
PIECE, TEXTS = 400, 50
#: Symbols of the automata: 0 is the gap between words, frequent letters have one of their own.
SYMBOLS, OWN = 64, 47
#: Long texts are parsed in pieces of this many symbols, side by side.
LENGTH = 512


@lru_cache(maxsize=1)
def _unicode() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: is it a letter, and its small letter."""
    small = np.arange(0x110000, dtype=np.uint32)
    letter = np.zeros(0x110000, bool)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            letter[i] = True
            low = c.lower()
            if len(low) == 1:
                small[i] = ord(low)
    return letter, small


def _points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols``: state x symbol, 0 where there is none.

    State 0 is the start; no transition leads back to it.
    """
    following, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols:
        new, p = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    out = np.zeros((len(following), SYMBOLS), np.int32)
    for state, steps in enumerate(following):
        for c, to in steps.items():
            out[state, c] = to
    return out


@lru_cache(maxsize=2)
def parser(references: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol of each code point, one joint step table, the start states and the size of each reference.

    An entry of the table is the next state times SYMBOLS, plus 1 where a new match begins.
    """
    letter, small = _unicode()
    seen = small[_points(list(references))]
    seen, times = np.unique(seen[letter[seen]], return_counts=True)
    symbol = np.where(letter, OWN + 1 + small % (SYMBOLS - OWN - 1), 0).astype(np.uint8)
    rank = np.zeros(0x110000, np.uint8)
    rank[seen[np.argsort(-times, kind="stable")[:OWN]]] = np.arange(1, min(OWN, len(seen)) + 1)
    symbol = np.where(rank[small] > 0, rank[small], symbol)
    tables, starts, sizes, offset = [], [], [], 0
    for text in references:
        codes = joined_words(symbol[_points([text])])
        step = suffix_automaton(codes.tolist())
        # One more state, between matches: each text starts there, and letters that the language lacks lead there.
        between = len(step)
        step = np.vstack([step, np.zeros((1, SYMBOLS), np.int32)])
        fresh = np.where(step[0] > 0, step[0], between)
        tables.append((np.where(step > 0, step, fresh) + offset) * SYMBOLS + ((step == 0) | (np.arange(len(step)) == between)[:, None]))
        starts.append((offset + between) * SYMBOLS)
        sizes.append(len(codes))
        offset += len(step)
    return symbol, np.concatenate(tables).ravel().astype(np.int32), np.array(starts, np.int32), np.array(sizes)


def joined_words(codes: np.ndarray) -> np.ndarray:
    """Symbols with every gap between words cut to one."""
    return codes[(codes > 0) | (np.append(0, codes[:-1]) > 0)]


def phrases(texts: list[str], references: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Number of matches that each text needs per language (texts x languages), and its letters."""
    symbol, step, starts, _ = parser(references)
    counts, sizes = np.zeros((len(texts), len(references))), np.zeros(len(texts), np.int64)
    for a, b in slices(texts):
        codes = symbol[_points(texts[a:b])]
        bounds = np.cumsum([0, *map(len, texts[a:b])])
        keep = (codes > 0) | (np.append(0, codes[:-1]) > 0)
        letters = np.diff(np.append(0, np.cumsum(codes > 0))[bounds])
        bounds = np.append(0, np.cumsum(keep))[bounds]
        codes = np.append(codes[keep], np.zeros(LENGTH, np.uint8))
        size = np.diff(bounds)
        pieces = -(-size // LENGTH)
        owner = np.repeat(np.arange(b - a), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = bounds[owner] + nth * LENGTH
        left = np.minimum(LENGTH, bounds[owner + 1] - begin)
        order = np.argsort(-left, kind="stable")
        owner, begin, left = owner[order], begin[order], left[order]
        grid = np.ascontiguousarray(codes[begin[:, None] + np.arange(LENGTH)].T).astype(np.int32)
        active = np.searchsorted(-left, -np.arange(LENGTH), side="left")
        state = np.repeat(starts[:, None], len(owner), axis=1)
        needed = np.zeros((len(references), len(owner)), np.int32)
        for t in range(LENGTH if len(owner) else 0):
            n = active[t]
            if not n:
                break
            to = step[state[:, :n] + grid[t, :n]]
            fresh = to & 1
            needed[:, :n] += fresh
            state[:, :n] = to - fresh
        for k in range(len(references)):
            counts[a:b, k] = np.bincount(owner, needed[k], b - a)
        sizes[a:b] = letters
    return counts, sizes


def references(docs: DataFrame, fold: Column, texts: int = TEXTS, piece: int = PIECE) -> dict[str, str]:
    """Reference text of each language: the middle of ``texts`` labelled texts, chosen by hash."""
    known = docs.where(fold & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    letters = F.regexp_count("text", F.lit(r"\p{L}")) > 0
    size = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    # A share that leaves about four times the texts needed, so that few rows are ordered.
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, 4 * texts / n))) for lang, n in size.items()], F.lit(0.0))
    few = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).where(letters)
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - piece) / 2)).cast("int")
    few = few.select("lang", "doc_id", F.xxhash64("doc_id", F.lit(1)).alias("order"), F.substring("text", middle, F.lit(piece)).alias("piece"))
    # min_by-style choice per language: the partial lists hold pieces of the small sample only.
    chosen = few.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct("order", "doc_id", "piece"))), 1, texts)["piece"].alias("pieces"))
    return {r.lang: "\n".join(r.pieces) for r in sorted(chosen.collect())}


def identify_language(docs: DataFrame, fold: Column) -> DataFrame:
    """``docs`` with lang_pred and score, from the whole text alone.

    References come from rows with a language for which ``fold`` (a condition on doc_id) holds.  Text
    that is null or has no letter is ``und`` with score 0, as is all text if no language is known.  The
    score is 1 minus the phrases needed by the best over those needed by the second best; a tie goes to
    the first language in code point order.
    """
    known = references(docs, fold)
    names, samples = [*known, "und"], tuple(known.values())

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            if not samples:
                yield pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0})
                continue
            counts, sizes = phrases(texts, samples)
            # A longer reference has longer matches by chance: weigh each match by the bits of its place.
            cost = counts * np.log2(parser(samples)[3] + 1)
            best = np.where(sizes > 0, cost.argmin(axis=1), len(samples))
            ranked = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
            score = np.where(sizes > 0, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
            yield pd.DataFrame({"lang_pred": [names[i] for i in best], "score": np.clip(score, 0, 1)})

    return docs.withColumn("_found", predict("text")).select("*", "_found.lang_pred", "_found.score").drop("_found")


def reference_fold() -> Column:
    """Two thirds of all ids; the rest stays unseen, to measure the predictions on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; held_out rows gave no reference text."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_language(docs, reference_fold()).select(
        "doc_id", (~F.coalesce(reference_fold(), F.lit(True))).alias("held_out"), "lang_pred", "score")
