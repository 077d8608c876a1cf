"""Byte-pair encoding and decoding as streams.

A merge list is usually applied by merging over and over within a whole word.
It can also be read from left to right: the last token of each prefix is the
one token that ends there and may follow the last token of the prefix before
it. No token is longer than the merge list's longest one, so a boundary is
final once all paths back from that many places meet in it. Tokens leave as
soon as they are final, and memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.memory import Remembered, per_worker
from shopflow.sources.tables import table_path

WORD_END = "</w>"
UTF8 = codecs.getincrementaldecoder("utf-8")
ROWS_OUT = 500
RECENT = 120_000        # words, and units of words, whose tokens are remembered; twice as many at most
KEPT_UNITS = 30_000
KEPT_PREFIXES = 80_000
SHORT = 48              # letters of a word up to which the tokens of its prefixes are remembered


def byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 256 + hidden.index(b)) for b in range(256))


class MergeList:
    """Which tokens a merge list makes, and which of them may stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[Iterable[str]]):
        self.vocabulary = vocabulary
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        self.fits: dict[tuple[str, str], bool] = {}
        # Sufficient lookahead: no later token can reach back over more letters.
        self.lookahead = max((len(t.removesuffix(WORD_END)) for t in vocabulary), default=1)
        self.prefixes = Remembered(self.tokens, KEPT_PREFIXES)

    def merge(self, letters: list[str]) -> list[str]:
        """Apply the merges by rank, leftmost first: the definition that all else follows."""
        while len(letters) > 1:
            best = min(zip(letters, letters[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            merged, i = [], 0
            while i < len(letters):
                pair = tuple(letters[i:i + 2]) == best
                merged.append("".join(best) if pair else letters[i])
                i += 1 + pair
            letters = merged
        return letters

    @staticmethod
    def letters(token: str) -> list[str]:
        body = token.removesuffix(WORD_END)
        return list(body[:-1]) + [body[-1] + token[len(body):]] if body else [token]

    def may_follow(self, before: str, token: str) -> bool:
        """Whether merging the letters of both leaves just these two tokens; "" stands for the word's start."""
        if len(self.fits) > 200_000:
            self.fits.clear()
        pair = [before, token] if before else [token]
        known = self.fits[before, token] = (before, token) not in self.rank and (
            self.merge([x for t in pair for x in self.letters(t)]) == pair)
        return known

    def tokens(self, text: str, end: str = "") -> tuple[str | None, ...]:
        """Tokens of a prefix, or with its word end of a whole word: those of a shorter prefix and the last one.

        Words share most of their prefixes, so the tokens before are mostly
        known. A place where no token ends gives None.
        """
        whole, n, vocabulary, fits = text + end, len(text), self.vocabulary, self.fits
        for start in range(n - self.lookahead if n > self.lookahead else 0, n):
            token = whole[start:]
            if token in vocabulary:
                before = self.prefixes[text[:start]] if start else ("",)
                if (last := before[-1]) is not None:
                    fit = fits.get((last, token))
                    if self.may_follow(last, token) if fit is None else fit:
                        return (*before, token)
        return (*(self.prefixes[text[:-1]] if n > 1 else ("",)), None)


def transduce(letters: Iterable[str], rules: MergeList) -> Iterator[str]:
    """Tokens of one word whose letters arrive one by one; the last letter carries the word end."""
    letters = iter(letters)
    head = list(islice(letters, SHORT + 1))
    if len(head) <= SHORT:
        if head:
            end = head[-1][1:]
            yield from filter(None, rules.tokens("".join(head).removesuffix(end), end))
        return
    # Letters since the last final boundary, and for each prefix its last token and where that
    # begins: None where no token ends, as in a vocabulary that lacks the letter.
    text, last, begins = "", [""], [0]
    reach, vocabulary, fits = rules.lookahead, rules.vocabulary, rules.fits
    for letter in chain(head, letters):
        text += letter[0]
        whole, n, found = text + letter[1:] if len(letter) > 1 else text, len(last), None
        begin = n - 1
        for start in range(n - 1, n - 1 - reach if n > reach else -1, -1):     # most tokens are short
            token = whole[start:]
            if token in vocabulary and (before := last[start]) is not None:
                fit = fits.get((before, token))
                if rules.may_follow(before, token) if fit is None else fit:
                    found, begin = token, start
                    break
        last.append(found)
        begins.append(begin)
        if n >= 4 * reach:
            paths = [_path(begins, end) for end in range(n - reach + 1, n + 1) if last[end]]
            final = max(set(paths[0]).intersection(*paths[1:]), default=0) if paths else 0
            if final:
                yield from _tokens(last, begins, final)
                text, last, begins = text[final:], last[final:], [max(b - final, 0) for b in begins[final:]]
    yield from _tokens(last, begins, len(last) - 1)


def _path(begins: list[int], end: int) -> list[int]:
    """Token boundaries on the way back from ``end``."""
    out = [end]
    while end > 0:
        end = begins[end]
        out.append(end)
    return out


def _tokens(last: list[str | None], begins: list[int], end: int) -> list[str]:
    return [last[e] for e in reversed(_path(begins, end)[:-1]) if last[e]]


class Codec:
    """Encoder and decoder for a word-end vocabulary stored as a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            config = json.load(f)
        self.rules = MergeList(config["model"]["vocab"], config["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        split = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.splits = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        # The same for ASCII text, which the standard library splits much faster.
        self.ascii_splits = re.compile(split.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.names = {i: t for t, i in [*self.rules.vocabulary.items(), *self.special.items()]}
        self.words, self.units = Remembered(self._word, RECENT), Remembered(self._unit, RECENT)

    def forget(self) -> None:
        """Give back most of the memory taken by words of texts.

        Which tokens fit together is kept, and so are the first units met, which
        are mostly the frequent ones: the next texts need them again.
        """
        self.words.forget()
        self.units.forget(KEPT_UNITS)
        pa.default_memory_pool().release_unused()

    def _unit(self, unit: str) -> tuple[bytes, str]:
        if unit in self.special:
            ids = [self.special[unit]]
        else:
            letters = [self.letters[b] for b in unit.encode()]
            letters[-1] += WORD_END
            ids = [self.rules.vocabulary[token] for token in transduce(letters, self.rules)]
        return array("I", ids).tobytes(), "".join(Decoder(self).feed(ids))

    def _word(self, word: str) -> tuple[bytes, str]:
        """Ids and decoded text of a stretch without ASCII white space."""
        units = []
        for i, part in enumerate(self.specials.split(word) if "<" in word else [word]):
            if i % 2:
                units.append(part)
            else:
                # Final sigma has a lower case of its own in Python, but not in this vocabulary.
                units += self.ascii_splits.findall(part.lower()) if part.isascii() else self.splits.findall(
                    unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        parts = [self.units[u] for u in units]
        if len(parts) == 1:
            return parts[0]
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers, and the text decoded from them."""
        ids, decoded = self.encode_all(pa.array([text], pa.string()))
        return ids[0].as_py(), decoded[0].as_py()

    def encode_all(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The same for many texts, each different word once."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        parts = [self.words[w] for w in words.dictionary.to_pylist()]
        ids = pa.array([p[0] for p in parts], pa.binary()).take(words.indices)
        decoded = pa.array([p[1] + " " if p[0] else "" for p in parts], pa.string()).take(words.indices)
        return (pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b""),
                pc.ascii_rtrim(pc.binary_join(pa.ListArray.from_arrays(split.offsets, decoded), ""), " "))


class Decoder:
    """State machine from ids to text: takes bytes, gives characters as soon as they are complete.

    By default tokens are written as in the vocabulary with a blank between
    them, which is how the vocabulary's own library decodes. With ``readable``
    the byte letters turn back into text and word ends into blanks.
    """

    def __init__(self, codec: Codec, readable: bool = False):
        self.codec, self.readable, self.started = codec, readable, False
        self.utf8 = UTF8("replace") if readable else None

    def feed(self, ids: Iterable[int]) -> Iterator[str]:
        for i in ids:
            name = self.codec.names.get(i)
            if name is None:
                continue
            if not self.readable:       # names are whole characters
                yield f" {name}" if self.started else name
                self.started = True
            elif i in self.codec.special.values():
                yield self.utf8.decode(name.encode())
            else:
                body = name.removesuffix(WORD_END)
                yield self.utf8.decode(bytes(map(self.codec.letters.index, body)) + b" " * (body != name))

    def close(self) -> str:
        """What is left of an incomplete character."""
        return self.utf8.decode(b"", final=True) if self.utf8 else ""


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded. Null and empty texts have no tokens and decode to an empty text;
    null ids, repeated rows and empty tables are passed through.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        codec = per_worker(f"codec of {tokenizer_file}", lambda: Codec(tokenizer_file))
        try:
            for batch in batches:
                for i in range(0, len(batch), ROWS_OUT):
                    part = batch.slice(i, ROWS_OUT)
                    ids, decoded = codec.encode_all(part["text"])
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], pc.divide(pc.binary_length(ids), 4).cast(pa.int64()), ids, decoded],
                        names=["id", "n_tokens", "ids", "decoded"])
        finally:
            codec.forget()      # idle workers would keep the memory from the tasks of later stages

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", id_col)


def word_vocabulary_file() -> str:
    """word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded: token count and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_texts(docs, tokenizer_file or word_vocabulary_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
