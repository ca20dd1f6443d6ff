"""Byte-level BPE: encode texts to token ids with the places of the tokens, and decode ids to texts.

The model of the tokenizers library works on characters, so each byte stands for one: printable bytes for
themselves, the others for characters from U+0100 on.  Words recur, so each distinct piece of a text is
encoded once and the ids of a text are put together from those of its pieces.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models

from riskloom.llm.common import slices, stored, table

#: The split pattern of the vocabulary: endings, words, numbers, signs and white space are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 1 << 18

_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
#: Character of each byte, as str.translate takes it after decoding as Latin-1, and back.
CHARACTERS = {b: 256 + i for i, b in enumerate(_OTHERS)}
BYTES = {c: b for b, c in CHARACTERS.items()}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(CHARACTERS)


def as_bytes(characters: str) -> bytes:
    return characters.translate(BYTES).encode("latin-1")


def rank_file(path: str | None = None) -> bytes:
    """Content of a rank file (a token in base64 and its id on each line).  ``path`` may be its folder, by default
    the one that the environment variable TOKENIZER_DIR names.  Only the calling process reads it."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANK_FILE) if os.path.isdir(path) else path, "rb") as f:
        return f.read()


def vocabulary(ranks: bytes) -> dict[str, int]:
    """Id of each token, written in characters."""
    return {as_characters(base64.b64decode(token)): int(i) for token, i in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def model(ranks: bytes) -> Tokenizer:
    """Tokenizer over the characters of bytes, for single pieces of text."""
    ids = vocabulary(ranks)
    # Any two tokens merge whose join is a token, lowest id first.
    merges = [(t[:i], t[i:]) for t in sorted(ids, key=ids.get) for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids]
    return Tokenizer(models.BPE(ids, merges, ignore_merges=True))


def token_bytes(ranks: bytes) -> list[bytes]:
    """Bytes of each id; ids that stand for no token have none."""
    names = {i: name for name, i in vocabulary(ranks).items()}
    return [as_bytes(names.get(i, "")) for i in range(max(names) + 1)]


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, one after another."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Pieces:
    """Ids of the distinct pieces seen so far; piece ``k`` has ``sizes[k]`` of them, from ``starts[k]`` on."""

    def __init__(self, ranks: bytes):
        self.model, self.split = model(ranks), regex.compile(PATTERN)
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.sizes, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        known, number = len(self.numbers), self.numbers.__getitem__
        rows = [np.array(list(map(number, self.split.findall(t))), np.int64) for t in texts]
        fresh = [as_characters(p.encode("utf-8", "replace")) for p in islice(self.numbers, known, None)]
        found = [e.ids for e in self.model.encode_batch_fast(fresh, add_special_tokens=False)]
        self.sizes = np.append(self.sizes, np.array(list(map(len, found)), np.int64))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.append(self.ids, np.array(list(chain.from_iterable(found)), np.int32))
        pieces = np.concatenate(rows)
        sizes = self.sizes[pieces]
        bounds = np.cumsum([0, *map(len, rows)])
        counts = np.diff(np.append(0, np.cumsum(sizes))[bounds])
        ids = ragged(self.ids, self.starts[pieces], sizes)
        if len(self.numbers) > REMEMBERED:
            self.clear()
        return ids, counts


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values.astype(np.int32))


def encode(docs: DataFrame, ranks: bytes, offsets: bool = False, packed: bool = False) -> DataFrame:
    """Token ids of each whole text: doc_id and ids for every row, in the order of the text.

    With ``offsets`` also starts and ends, the characters that each token covers (end exclusive); tokens that
    share a character all cover it.  With ``packed`` also packed, the ids as unsigned 32-bit integers, lowest byte
    first, as training files hold them.  No special tokens are added, and their names are ordinary text.  Null and
    empty texts have no ids; repeated rows and null ids each keep their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        pieces = Pieces(ranks)
        lengths = np.array(list(map(len, token_bytes(ranks))))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                ids, counts = pieces.encode(texts[a:b])
                columns = {"doc_id": batch.column("doc_id")[a:b], "ids": _lists(ids, counts)}
                if offsets:
                    data = np.frombuffer("".join(texts[a:b]).encode("utf-8", "replace"), np.uint8)
                    character = np.cumsum((data & 0xC0) != 0x80) - 1
                    end = np.cumsum(lengths[ids])
                    before = np.repeat(np.cumsum([0, *map(len, texts[a:b])])[:-1], counts)
                    columns["starts"] = _lists(character[end - lengths[ids]] - before, counts)
                    columns["ends"] = _lists(character[end - 1] + 1 - before, counts)
                if packed:
                    ends = np.append(0, 4 * np.cumsum(counts)).astype(np.int32)
                    columns["packed"] = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_pydict(columns)

    more = ", starts array<int>, ends array<int>" * offsets + ", packed binary" * packed
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id long, ids array<int>{more}")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with the columns data and text (in place of any so named): what each list ``ids`` stands for.

    Any list decodes, also a part of a text's ids: characters that it cuts are whole again where their tokens
    follow each other, and U+FFFD in the text where a part is missing.  Null lists and ids without a token give nothing.
    """
    kept = tokens.drop("data", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(ranks)
        known += [b""]  # the last one stands for all other ids
        for batch in batches:
            lists = batch.column("ids")
            ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
            ids = np.where((ids < 0) | (ids >= len(known)), len(known) - 1, ids)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)).tolist()
            data = [b"".join(map(known.__getitem__, ids[a:b].tolist())) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    out = kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("data", BinaryType())]))
    return out.withColumn("text", F.make_valid_utf8(F.col("data").cast("string")))


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes that they decode to."""
    content = rank_file(ranks)
    tokens = encode(table(spark, folder, "documents"), content, packed=True)
    tokens = stored(tokens.select("doc_id", "ids", F.sha2("packed", 256).alias("ids_sha256")), "tokens")
    return decode(tokens, content).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
