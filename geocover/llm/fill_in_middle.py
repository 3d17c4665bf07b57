"""Rearrange texts for fill-in-the-middle training: a cut-out middle moves behind what surrounds it.

Cuts are wanted both as characters, for the reader, and as bytes, for slicing UTF-8.  Most text is ASCII, where
the two are equal, so only the exceptions are indexed: the position of every multibyte character and how many
bytes it has beyond one.  A binary search for a cut among these positions gives the excess before it; the rest
is a subtraction or an addition.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.llm.hashing import small_parts, text_bytes

PART_BYTES = 4 << 20
RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True


class Multibyte:
    """The multibyte characters of a UTF-8 buffer: where they are, and how many excess bytes precede each."""

    def __init__(self, raw: np.ndarray):
        self.byte = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.byte]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([np.zeros(1, np.int64), np.cumsum(excess)])
        self.char = self.byte - self.excess[:-1]

    def chars(self, byte: np.ndarray) -> np.ndarray:
        """Characters before each byte position that starts a character or ends the buffer."""
        return byte - self.excess[np.searchsorted(self.byte, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        """The byte position of each character position."""
        return char + self.excess[np.searchsorted(self.char, char)]


def token_starts(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Byte positions at which a token starts: a run of ASCII letters, or any other single character."""
    letter = _IS_LETTER[raw]
    goes_on = np.zeros(len(raw), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[ends[ends < len(raw)]] = False
    return np.flatnonzero(~goes_on & ((raw & 0xC0) != 0x80))


@dataclass(frozen=True)
class Settings:
    """How texts are rearranged.

    ``unit`` is what cuts fall between: ``token`` (a run of ASCII letters, or any other character) or
    ``character``.  Of 100 texts about ``rearranged`` are changed, and of 100 of these about ``suffix_first`` put
    the suffix first.  ``marks`` go before prefix, suffix and middle; a text that holds one stays plain.
    """

    seed: int = 1
    unit: str = "token"
    rearranged: int = 90
    suffix_first: int = 20
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")


def _draws(seed: int, ids: pa.Array) -> np.ndarray:
    """Four 32-bit numbers for each id, from its hash."""
    found = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist()]
    return np.frombuffer(b"".join(found), ">u4").reshape(-1, 4).astype(np.int64)


def rearrange(ids: pa.Array, texts: pa.Array, how: Settings) -> pa.StructArray:
    """The fields of ``RESULT`` for each text."""
    raw, ends = text_bytes(texts)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    index, draw = Multibyte(raw), _draws(how.seed, ids)
    if how.unit == "character":
        first = index.chars(begins)
        n = index.chars(ends) - first
    elif how.unit == "token":
        starts = np.append(token_starts(raw, ends), len(raw))
        first = np.searchsorted(starts[:-1], begins)
        n = np.searchsorted(starts[:-1], ends) - first
    else:
        raise ValueError(f"unit must be token or character, not {how.unit}")
    units = np.sort(draw[:, :2] % (n[:, None] + 1), axis=1) + first[:, None]
    cuts = index.bytes(units) if how.unit == "character" else starts[units]
    chars = index.chars(np.hstack([begins[:, None], cuts]))
    marked = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), "|".join(map(re.escape, how.marks)))
    plain = (n == 0) | np.asarray(marked) | (draw[:, 2] % 100 >= how.rearranged)
    form = np.where(plain, "plain", np.where(draw[:, 3] % 100 < how.suffix_first, "spm", "psm"))
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in how.marks)
    data, out = raw.tobytes(), []
    for kind, a, (b, c), d in zip(form.tolist(), begins.tolist(), cuts.tolist(), ends.tolist()):
        if kind == "plain":
            out.append(data[a:d])
        elif kind == "psm":
            out.append(b"".join((prefix_mark, data[a:b], suffix_mark, data[c:d], middle_mark, data[b:c])))
        else:
            out.append(b"".join((suffix_mark, data[c:d], prefix_mark, data[a:b], middle_mark, data[b:c])))
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(chars[:, 1] - chars[:, 0], mask=plain),
         pa.array(chars[:, 2] - chars[:, 1], mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(id_: Column, text: Column, how: Settings = Settings()) -> Column:
    """A struct of n (units of the text), form, prefix_chars, middle_chars and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it
    is, with null lengths.  The id alone decides form and cuts, so repeated ids with equal texts give equal
    results, however rows are dealt out.  A null text counts as empty, and an empty one stays plain; a null id
    draws like an empty one.
    """
    @F.arrow_udf(RESULT)
    def rearranged(ids: pa.Array, texts: pa.Array) -> pa.Array:
        done, parts = 0, []
        for part in small_parts(texts, PART_BYTES):
            parts.append(rearrange(ids.slice(done, len(part)), part, how))
            done += len(part)
        return pa.concat_arrays(parts or [rearrange(ids, texts, how)])

    return rearranged(id_.cast("string"), text)


def restore(output: Column, form: Column, how: Settings = Settings()) -> Column:
    """The original text of a rearranged one; its marks occur nowhere else in it."""
    part = F.split(output, "|".join(rf"\Q{m}\E" for m in how.marks))
    joined = F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
    return F.when(form == "plain", output).otherwise(
        joined.otherwise(F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1)))))


def rearranged_documents(spark, sf_dir: str) -> DataFrame:
    """Every document's form and cuts, with hashes of the rearranged text and of the text restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = docs.select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "made.*")
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
