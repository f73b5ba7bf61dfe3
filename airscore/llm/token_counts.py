"""Count the tokens of texts of any length, with a SentencePiece byte-pair model.

A huge text is encoded in overlapping chunks. Byte-pair merging has a useful
property: a row of tokens is the encoding of its text exactly if every two
neighbours are the encoding of theirs. So where two chunks hold the same token
at the same place, following the first up to it and the second from there on
gives what encoding the whole text would. Where no such token exists, as may
happen in a long run of one character, the overlap grows until there is one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airscore.session import ship_package

# Texts of more bytes than a chunk are encoded chunk by chunk.
CHUNK_BYTES, OVERLAP_BYTES = 1 << 14, 128
TOKENIZER_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"  # how the model writes a space


class ChunkEncoder:
    """A byte-pair model that tells where in a text each token starts."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self.model.normalize("a  ﬁ b") != "a  ﬁ b".replace(" ", SPACE_MARK).join([SPACE_MARK, ""]):
            raise ValueError("the model must keep texts as they are but for one space put first")
        ids = range(self.model.vocab_size())
        self.lengths = np.array([1 if self.model.is_byte(i) else len(piece.replace(SPACE_MARK, " ").encode())
                                 for i, piece in zip(ids, self.model.id_to_piece(list(ids)), strict=True)])

    def tokens(self, data: bytes, start: int, end: int) -> np.ndarray:
        """Tokens of ``data[start:end]``, each as its start in ``data`` times the vocabulary size, plus its id."""
        ids = np.array(self.model.encode(data[start:end].decode()), dtype=np.int64)
        # Counted in the text behind the space that the model puts first.
        begins = start + np.cumsum(self.lengths[ids]) - self.lengths[ids]
        return begins * len(self.lengths) + ids


def _character_start(data: bytes, at: int) -> int:
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _splice(parts: list[np.ndarray], fresh: np.ndarray) -> bool:
    """Go over from the encoding so far to ``fresh`` at a token that both hold, if there is one."""
    for last in range(len(parts) - 1, -1, -1):
        _, here, there = np.intersect1d(parts[last], fresh, assume_unique=True, return_indices=True)
        if len(here):
            parts[last:] = [parts[last][:here[0]], fresh[there[0]:]]
            return True
        if len(parts[last]) and parts[last][0] < fresh[0]:
            return False
    return False


def encode_in_chunks(encoder: ChunkEncoder, text: str, chunk: int = CHUNK_BYTES,
                     overlap: int = OVERLAP_BYTES) -> np.ndarray:
    """Ids of the tokens of a whole text, of which no more than needed is encoded at once."""
    data = text.replace(SPACE_MARK, " ").encode()
    done = _character_start(data, min(chunk, len(data)))
    parts = [encoder.tokens(data, 0, done)]
    while done < len(data):
        end, width = _character_start(data, min(done + chunk, len(data))), overlap
        while True:
            start = _character_start(data, max(done - width, 0))
            fresh = encoder.tokens(data, start, end)
            if start == 0:
                parts = [fresh]
                break
            if _splice(parts, fresh):
                break
            width *= 2
        done = end
    return np.concatenate(parts) % len(encoder.lengths)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> ChunkEncoder:
    return ChunkEncoder(model)


def count_tokens(documents: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row: UTF-8 bytes and tokens of its whole text.

    ``tokenizer`` is the path of a SentencePiece byte-pair model, by default the
    32k one in the folder ``TOKENIZER_DIR`` names. Begin and end tokens are not
    counted, and strings that look like special tokens are ordinary text. Null
    and empty texts have none. Repeated rows and rows without an id each come
    back; an empty table gives no rows; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            sizes = batch["n_bytes"].to_pylist()
            short = iter(encoder.model.encode([t for t, n in zip(texts, sizes, strict=True) if n <= CHUNK_BYTES],
                                              num_threads=1))
            counts = [len(next(short) if n <= CHUNK_BYTES else encode_in_chunks(encoder, t))
                      for t, n in zip(texts, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
