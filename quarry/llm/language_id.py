"""Language of a text by compression.

For every language a raw-content dictionary is made of sample texts.  A text is
encoded with each dictionary, a piece at a time so that a long text doesn't
become its own dictionary; the language whose dictionary leaves the fewest
bytes wins.  The relative margin to the next language is the score, and texts
with a narrow margin are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import sliced
from quarry.sources.tables import read_table

# A dictionary holds at most so many bytes, from at most so many sample texts of a language.
DICTIONARY_BYTES = 64 << 10
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000
PLACES = 1 << 50
PIECE_BYTES = 2048
LEVEL = 3
SHORTEST_MATCH = 3
MARGIN = 0.01
UNDETERMINED = "und"

_LETTER = np.ones(256, bool)
_LETTER[:128] = False
_LETTER[97:123] = True


def letters_only(texts: pa.Array) -> Iterator[bytes]:
    """Each text in lower case, with one space for every run of other ASCII characters than letters."""
    for _, data, offsets in sliced(pc.utf8_lower(texts)):
        letter = _LETTER[data]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        places = np.r_[0, np.cumsum(kept)][offsets]
        out = np.where(letter, data, np.uint8(32))[kept].tobytes()
        for a, b in zip(places[:-1].tolist(), places[1:].tolist()):
            yield out[a:b]


def sample_dictionaries(labelled: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, bytes]:
    """Bytes of sample texts for every language of ``labelled``, as many for each, commonest language first.

    At most ``SAMPLE_TEXTS`` different texts of a language are read, chosen by
    their hash, so a text that is repeated often counts once.  They are cut to ``SAMPLE_CHARS`` characters from their first letter on, so
    that a few long ones don't fill the dictionary.  Texts without letters are
    left out.  The sample of a language with less text than others is repeated.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sample = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{SAMPLE_CHARS - 1}}}", 0)
    found = rows.groupBy(lang).agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(text))).collect()
    if not found:
        return {}
    counts = {r[0]: r[1] for r in found}
    # With fewer texts than are wanted all are taken, however the estimate errs.
    share = {r[0]: 1.0 if r[2] < 4 * SAMPLE_TEXTS else 2 * SAMPLE_TEXTS / r[2] for r in found}
    limits = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    place = F.pmod(F.xxhash64(text), F.lit(PLACES))
    chosen = (rows.filter(place < limits[F.col(lang)] * PLACES)
              .select(F.col(lang).alias("lang"), sample.alias("text"), place.alias("place"))
              .distinct())
    # The rows of a language number at most about four times SAMPLE_TEXTS by now.
    kept = (chosen.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("rows"))
            .select("lang", F.slice("rows", 1, SAMPLE_TEXTS)["text"].alias("texts")).collect())
    joined = {r["lang"]: b" ".join(letters_only(pa.array(r["texts"]))) for r in kept}
    size = min(DICTIONARY_BYTES, max(map(len, joined.values()), default=0))
    return {name: b" ".join([joined[name]] * (size // len(joined[name]) + 1))[:size]
            for name in sorted(joined, key=lambda name: (-counts[name], name))}


class Encoder:
    """Sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=SHORTEST_MATCH, write_checksum=False, write_content_size=False, write_dict_id=False)
        self.encoders = [zstandard.ZstdCompressor(
            compression_params=options,
            dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for data in dictionaries.values()]

    def predict(self, data: bytes) -> tuple[str, float]:
        """Best language and its margin; on a tie the commonest language."""
        if not self.names:
            return UNDETERMINED, 0.0
        pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(e.compress(p)) for p in pieces), k) for k, e in enumerate(self.encoders))
        margin = 1.0 if len(sizes) == 1 else (sizes[1][0] - sizes[0][0]) / max(1, sizes[1][0])
        return self.names[sizes[0][1]], margin


def identified(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN,
               text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``; the last is false where the margin is narrow.

    Null texts and texts without a letter are undetermined and not accepted.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(dictionaries)
        for batch in batches:
            texts = batch.column(text)
            written = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_pylist()
            found = [encoder.predict(data) if any_letter else (UNDETERMINED, 0.0)
                     for data, any_letter in zip(letters_only(texts), written)]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"lang_pred": pa.array([f[0] for f in found], pa.string()),
                        "score": pa.array([f[1] for f in found], pa.float64()),
                        "accepted": pa.array([f[0] != UNDETERMINED and f[1] >= margin for f in found], pa.bool_())}
            yield pa.record_batch([columns[name] for name in names], names)

    names = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    schema = docs.select(*names).schema
    names = [*names, "lang_pred", "score", "accepted"]
    return docs.mapInArrow(rows, schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    learned = sample_dictionaries(docs.filter(~held_out(F.col("doc_id"))))
    return identified(docs.select("doc_id", "text"), learned).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
