"""Language of a text: the one whose dictionary compresses it best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivescope.llm.tables import stored

SAMPLE_DOCS = 1000
DICTIONARY_BYTES = 8192
CHUNK_BYTES = 4096
#: Short matches count, so that a language's endings and small words do.
CODER = {"min_match": 4, "strategy": zstandard.STRATEGY_LAZY, "window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 4}
NONE = "und"
#: Letters of scripts that are written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
_LETTERS = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def terms(text: Column) -> Column:
    """What a dictionary may hold of a text, once each: its words and word pairs, and sequences
    of two to four letters where words aren't set apart.  Very long words count in pieces."""
    text = F.lower(text)
    words = F.regexp_extract_all(F.regexp_replace(text, UNSPACED, " "), F.lit(r"[^\x20\x09-\x0D]{1,40}"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    sequences = [F.regexp_extract_all(text, F.lit(f"(?=({UNSPACED}{{{n}}}))"), F.lit(1)) for n in (2, 3, 4)]
    return F.array_distinct(F.concat(words, pairs, *sequences))


def dictionaries(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A raw-content dictionary for each ``lang`` of ``docs(doc_id, text, lang)``.

    It holds the ``terms`` that most of the language's documents use, most frequent last, without those that are as frequent in another language.
    Up to ``sample_docs`` documents of each language are read for it.
    """
    ids = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    # Far more low hashes than the sample takes, so that a large language isn't ranked whole.
    share = F.lit(2.0 * sample_docs + 100) / F.col("count")
    low = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= share
    ids = ids.join(F.broadcast(ids.groupBy("lang").count()), "lang").where(low).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs).select("doc_id", "lang")
    found_terms = docs.select("doc_id", "lang", "text").join(ids, ["doc_id", "lang"]).select("lang", F.explode(terms(F.col("text"))).alias("term"))
    counts = found_terms.groupBy("lang", "term").agg(F.count("*").alias("docs"))
    totals = stored(ids.groupBy("lang").agg(F.count("*").alias("all_docs")), "languages")
    shares = counts.join(totals, "lang").withColumn("share", F.col("docs") / F.col("all_docs"))
    best = F.max("share").over(Window.partitionBy("term"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("share"), "term")
    chosen = (
        shares.withColumn("best", best)
        .where("share > 0.5 * best and docs > 1")
        .withColumn("n", F.row_number().over(ranked))
        .where(F.col("n") <= size // 4)
    )
    found: dict[str, bytes] = {r.lang: b"" for r in totals.collect()}
    for r in chosen.select("lang", "term", "n").orderBy("lang", "n").collect():
        if len(found[r.lang]) < size:
            found[r.lang] = r.term.encode() + b" " + found[r.lang]
    return found


def letters(text: str) -> bytes:
    """The text in lower case, without ASCII digits and punctuation."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the whole text takes with each dictionary.

    It is encoded in chunks, so that the dictionary, not the text before, explains each.
    """
    total = np.zeros(len(compressors))
    for k in range(0, len(text), CHUNK_BYTES):
        chunk = text[k : k + CHUNK_BYTES]
        total += [len(c.compress(chunk)) for c in compressors]
    return total


def _classify(known: dict[str, bytes], margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(known)
        coder, coders = zstandard.ZstdCompressionParameters(write_content_size=False, **CODER), []
        for name in names:
            words = zstandard.ZstdCompressionDict(known[name] or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=coder)
            coders.append(zstandard.ZstdCompressor(dict_data=words, compression_params=coder))
        for batch in batches:
            lang, score, clear = [], [], []
            for text in batch.column("text").to_pylist():
                if not names or not text or not any(map(str.isalpha, text)):
                    lang.append(NONE)
                    score.append(0.0)
                    clear.append(False)
                    continue
                size = sizes(letters(text), coders)
                best = int(size.argmin())
                lang.append(names[best])
                score.append(float(1 / np.exp2(np.maximum(size[best] - size, -1000)).sum()))
                clear.append(len(size) < 2 or bool(np.partition(size, 1)[1] >= size[best] * (1 + margin)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(clear, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "clear"],
            )

    return run


def identify(docs: DataFrame, learn_from: Column, margin: float = 0.02) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score, clear`` for each row.

    Languages are those in ``lang`` of the rows for which ``learn_from`` holds; other
    rows' languages are not read.  ``lang_pred`` is the language whose dictionary makes
    the whole text smallest, ties going to the first by name.  ``score`` is its share of
    belief if each byte saved halves that in the others.  ``clear`` is false where
    the next language needs less than ``margin`` more bytes: callers that want few
    errors reject these.  A null text, one without letters, and any text if there was
    nothing to learn from, gives ``und`` with score 0.
    """
    known = dictionaries(docs.where(learn_from).select("doc_id", "text", "lang"))
    return docs.select("doc_id", "text").mapInArrow(
        _classify(known, margin), "doc_id long, lang_pred string, score double, clear boolean"
    )
