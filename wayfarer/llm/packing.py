"""Best-fit packing of tokenised documents into sequences of one length, by minimum bin slack.

Only lengths matter to packing, and there are no more of them than a sequence has tokens. So the plan is
made from a count per length: take the longest piece left, find by subset sums over the lengths
available the combination that fills its sequence best, and use that combination as often as the counts
allow. Pieces then look up their place by their number among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm.text import keep, worker_memory
from wayfarer.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
RANGES = 1024


#: How the vocabulary splits lower-cased text, and the same for text of printable ASCII and À-ÿ.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: Byte-level vocabularies write bytes that don't print as the characters from 256 on.
UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SHOWN = {b: 256 + n for n, b in enumerate(UNPRINTED)}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, word by word.

    For vocabularies that never join text across white space; words met before aren't encoded again.
    Words of plain Latin letters are split here, since most of their parts are known already, and only
    new parts go to the vocabulary's model. All other words go through the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        steps = json.loads(vocabulary).get("pre_tokenizer") or {}
        self.splits = [s.get("pattern", {}).get("Regex") for s in steps.get("pretokenizers", [])][:1] == [SPLIT]
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        words = text.split()  # bytes split at ASCII white space only
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                self.parts.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        others = []
        for word in words:
            shown = word.decode()
            if self.splits and PLAIN.fullmatch(shown) and "<|" not in shown:  # special tokens start with <|
                self.known[word] = b"".join([self.parts.get(p) or self._part(p) for p in PLAIN_SPLIT.findall(shown.lower())])
            else:
                others.append(word)
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, _packed(c.ids)) for w, c in zip(others, coded))

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(SHOWN)
        self.parts[part] = ids = _packed([t.id for t in self.model.tokenize(shown)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder, which outlives a task."""
    memory, key = worker_memory(), ("encoder", zlib.crc32(vocabulary.encode()))
    if key not in memory:
        memory[key] = WordEncoder(vocabulary)
    return memory[key]


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), end each with id 1 and cut those over ``tokens`` long.

    Returns doc_id, piece, start, length and ids_crc32, and the ids if asked for. A null text is empty.
    ``vocabulary`` is the text of a tokenizer file.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(ids), 4 * tokens)):
                    own = ids[at : at + 4 * tokens]
                    row = (doc_id.as_py(), k, at // 4, len(own) // 4, zlib.crc32(own))
                    rows.append(row + (np.frombuffer(own, dtype="<i4"),) if with_ids else row)
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(coded, schema)


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """The lengths, repeats included, whose sum comes closest to ``room`` without passing it.

    ``counts[n]`` pieces of length n are there. Bit s of ``reached`` says that a sum s can be made;
    long pieces are tried first, so short ones stay for later gaps.
    """
    reached, steps = 1, []
    everything = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[1 : room + 1])[::-1] + 1:
        for _ in range(min(int(counts[length]), room // int(length))):
            more = (reached | reached << int(length)) & everything
            if more == reached:
                break
            steps.append((int(length), reached))
            reached = more
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(lengths: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go.

    Rows: pieces of ``length`` numbered from ``first`` on go into sequences from ``sequence`` on,
    ``copies`` to each, from ``offset`` on.
    """
    counts = np.zeros(tokens + 1, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] = n
    used, sequence, rows = np.zeros_like(counts), 0, []
    while (left := np.flatnonzero(counts)).size:
        longest = int(left[-1])
        counts[longest] -= 1
        chosen = [longest, *fullest(counts, tokens - longest)]
        counts[longest] += 1
        parts, copies = np.unique(chosen, return_counts=True)
        times = int((counts[parts] // copies).min())
        offset = 0
        for length, n in zip(parts[::-1], copies[::-1]):
            rows.append((int(length), int(used[length]), sequence, int(n), offset))
            used[length] += n * times
            offset += int(n * length)
        counts[parts] -= copies * times
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which :func:`token_pieces` made and a table holds.

    The plan grows with the number of different lengths, at most ``tokens``, and not with the pieces.
    """
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANGES)))
    counts = keep(parted.groupBy("length", "_part").agg(F.count("*").alias("n")), "length-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(lengths, tokens).sort_values(["length", "first"])
    keys = plan["length"].to_numpy() << 48 | plan["first"].to_numpy()
    first, sequence, copies, offset = (plan[c].to_numpy() for c in ("first", "sequence", "copies", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1
        nth = number.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // copies[at], "offset": offset[at] + nth % copies[at] * length.to_numpy()})

    # Number the pieces of a length in ranges, so that a common length isn't numbered by one task.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    starts = counts.select(F.col("length").alias("_length"), F.col("_part").alias("_of"), before.alias("_before"))
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = parted.withColumn("_nth", F.row_number().over(order) - 1)
    joined = numbered.join(starts, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn("_place", placed("length", F.col("_before") + F.col("_nth"))).select(*pieces.columns, "_place.*")


def read_vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 4,096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pack_pieces(keep(token_pieces(docs, read_vocabulary()), "pieces"))
