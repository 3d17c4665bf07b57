"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for every piece of a fixed public vocabulary.  A word's likelihood is the sum
over all its segmentations, computed left to right (forward algorithm); a text's is the product over its
words.  Each batch scores every distinct word once.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.llm.hashing import Words, small_parts

LONGEST_PIECE = 12
PART_BYTES = 2 << 20  # of text scored at once
LONGEST_RUN = 40  # longer words are scored as runs of this many bytes, to stay within floating-point range
SCALE = 64.0  # multiplied in per byte and taken out again, for the same reason
SMOOTHING = 0.1
EVIDENCE_WORDS = 30.0  # a text counts as at most this many independent words in its score
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNKNOWN = "und"
_FILTER_BITS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Pieces and ids of a byte-pair vocabulary file; by default the many-language one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _piece_hash(raw: np.ndarray) -> np.uint64:
    total = np.uint64(0)
    with np.errstate(over="ignore"):
        for byte in raw:
            total = total * _BASE + np.uint64(byte) + np.uint64(1)
    return total


@dataclass
class LanguageModel:
    """Piece hashes in order, and per piece a probability for each language."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray
    prior: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.pieces >> np.uint64(64 - _FILTER_BITS)] = True

    def word_scores(self, raw: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Log-likelihood of each byte run of at most LONGEST_RUN bytes, per language."""
        out = np.zeros((len(start), len(self.languages)))
        order = np.argsort(length, kind="stable")
        edges = np.searchsorted(length[order], np.arange(1, LONGEST_RUN + 2))
        for size, (a, b) in enumerate(zip(edges[:-1], edges[1:]), 1):
            for c in range(a, b, 20_000):
                rows = order[c:min(b, c + 20_000)]
                letters = raw[start[rows][None, :] + np.arange(size)[:, None]].astype(np.uint64) + np.uint64(1)
                forward = [np.ones((len(rows), len(self.languages)))]
                forward += [np.zeros_like(forward[0]) for _ in range(size)]
                for i in range(size):
                    code = np.zeros(len(rows), np.uint64)
                    for j in range(i, min(size, i + LONGEST_PIECE)):
                        code = code * _BASE + letters[j]
                        near = np.flatnonzero(self.maybe[code >> np.uint64(64 - _FILTER_BITS)])
                        at = np.minimum(np.searchsorted(self.pieces, code[near]), len(self.pieces) - 1)
                        is_piece = self.pieces[at] == code[near]
                        near, at = near[is_piece], at[is_piece]
                        forward[j + 1][near] += forward[i][near] * self.chances[at] * SCALE ** (j - i + 1)
                out[rows] = np.log(forward[size]) - size * np.log(SCALE)
        return out

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-likelihood of a word, and the number of words, per text."""
        words = Words(texts, lower=True)
        raw = np.where((words.raw >= 65) & (words.raw <= 90), words.raw + np.uint8(32), words.raw)
        known, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        start, length = words.start[first], (words.stop - words.start)[first]
        runs = -(-length // LONGEST_RUN)
        owner = np.repeat(np.arange(len(known)), runs)
        step = (np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)) * LONGEST_RUN
        each = self.word_scores(raw, start[owner] + step, np.minimum(LONGEST_RUN, length[owner] - step))
        score = np.zeros((len(known), len(self.languages)))
        np.add.at(score, owner, each)
        total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(score[which], axis=0)])
        count = words.counts
        return np.diff(total[words.offsets], axis=0) / np.maximum(1, count)[:, None], count


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500,
                  vocabulary_path: str | None = None) -> LanguageModel:
    """Count each language's pieces in about ``per_language`` of its texts, chosen by a hash of the text.

    That number bounds the training work and is the only sampling here.  Texts or labels that are null are left
    out.  With no labelled text the model knows no language.
    """
    pieces = vocabulary(vocabulary_path)
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, F.lit(per_language / sizes[lang])).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens={})
        words: Counter = Counter()
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                words.update((lang, word) for word in text.lower().split())
        found: Counter = Counter()
        for (lang, word), times in words.items():
            for piece in encoder.encode_ordinary(word):
                found[lang, piece] += times
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.int32()),
                                          pa.array(list(found.values()), pa.int64())], ["lang", "piece", "n"])

    counts = chosen.mapInArrow(count, "lang string, piece int, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table = np.zeros((len(pieces), len(languages)))
    for row in counts.toLocalIterator():
        table[row.piece, languages.index(row.lang)] = row.n
    usable = [(int(_piece_hash(np.frombuffer(p, np.uint8))), rank) for p, rank in pieces.items()
              if len(p) <= LONGEST_PIECE and (len(p) == 1 or table[rank].any())]
    usable.sort()
    chances = table[[rank for _, rank in usable]] + SMOOTHING
    chances /= chances.sum(axis=0)
    prior = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.array([h for h, _ in usable], np.uint64), chances, np.log(prior / max(1, prior.sum())))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score): the likeliest learned language and its posterior chance.

    Null texts, texts without a letter, and any text if no language was learned give ``und`` and 0.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            lang, score = [], []
            for part in small_parts(column, PART_BYTES):
                mean, count = model.text_scores(part)
                logit = mean * np.minimum(count, EVIDENCE_WORDS)[:, None] + model.prior
                chance = np.exp(logit - logit.max(axis=1, keepdims=True))
                lang.append(np.array(model.languages, object)[logit.argmax(axis=1)])
                score.append(1 / chance.sum(axis=1))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(lang or [[]]), pa.string()),
                                              pa.array(np.concatenate(score or [[]]), pa.float64())], ["lang", "score"])

    # Filters on the result must not run the scoring a second time.
    predict = predict.asNondeterministic()
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(none)


def held_out(id_col: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept away from training, by a checksum of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
