"""How the tokens of two tokenizers line up over the same texts.

Documents are shuffled by their full text, so each distinct text is tokenised and
aligned once however many documents hold it. Pairs of linked tokens are then
counted over the corpus, a text weighing as much as it has documents, and the
measures of each text go back to all of its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.packing import load_encoding
from forecourt.operators.lineage import materialize

# A key is frequent if more than one in this many rows have it.
FREQUENT = 500_000
# A pair is stored as one number: the id of A times this, plus the id of B.
PAIR_BASE = 1 << 32
TEXTS_AT_ONCE = 256

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ALIGNED_SCHEMA = ("doc_id long, text_hash long, digest string, n_docs long, n_a long, n_b long, n_groups long, n_links long, "
                  "groups_sha256 string, pairs array<long>, links array<int>")


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._lengths = np.array([len(token) for token in tokens], np.int64)

    def ends(self, ids: np.ndarray, expected: bytes) -> np.ndarray | None:
        """Where each token ends in ``expected``, or None if the tokens do not spell it."""
        spelled = b"".join(map(self._tokens.__getitem__, ids.tolist()))
        return np.cumsum(self._lengths[ids]) if spelled == expected else None


def piece_bytes(piece: str) -> bytes:
    """The text of a sentence piece: U+2581 is a space, and <0xHH> the byte HH."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Tokenises texts with a byte-level (A) and a sentence-piece (B) vocabulary and links their tokens."""

    def __init__(self, folder: str):
        import sentencepiece

        self._a = load_encoding(folder)
        self._b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self._a_bytes = TokenBytes([self._a.decode_single_token_bytes(i) for i in range(self._a.n_vocab)])
        n_pieces = self._b.get_piece_size()
        self._b_bytes = TokenBytes([piece_bytes(self._b.id_to_piece(i)) for i in range(n_pieces)])
        # Every id in decimal, followed by each of the marks that can come after it.
        self._stride = max(self._a.n_vocab, n_pieces)
        self._written = [f"{i}{mark}" for mark in ",|;" for i in range(self._stride)]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text the measures, the distinct linked pairs and how often each is linked."""
        for text, b in zip(texts, self._b.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            a = np.asarray(self._a.encode_to_numpy(spaced, disallowed_special=()), np.int64)
            yield self._link(spaced.encode(), a, np.asarray(b, np.int64))

    def _link(self, data: bytes, a: np.ndarray, b: np.ndarray) -> tuple:
        a_ends, b_ends = self._a_bytes.ends(a, data), self._b_bytes.ends(b, data)
        if a_ends is None or b_ends is None:
            return 0, 0, 0, 0, "", (), ()
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # B tokens that overlap each A token: from the one that covers its first byte to that of its last.
        first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
        n_linked = np.searchsorted(b_ends, a_ends - 1, "right") - first + 1
        total = int(n_linked.sum())
        nth = np.arange(total) - np.repeat(np.cumsum(n_linked) - n_linked, n_linked)
        pairs, links = np.unique(np.repeat(a * PAIR_BASE, n_linked) + b[np.repeat(first, n_linked) + nth],
                                 return_counts=True)
        written = self._write_groups(a, b, np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends))
        return len(a), len(b), len(cuts), total, hashlib.sha256(written.encode()).hexdigest(), pairs, links

    def _write_groups(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> str:
        """The ids of all groups as text: ``a1,a2|b1;a3|b2,b3``."""
        a_codes, b_codes = a.copy(), b.copy()
        a_codes[np.append(a_groups[1:] != a_groups[:-1], True)] += self._stride
        b_codes[np.append(b_groups[1:] != b_groups[:-1], True)] += 2 * self._stride
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(b_groups, a_groups, "left")] = a_codes
        codes[np.arange(len(b)) + np.searchsorted(a_groups, b_groups, "right")] = b_codes
        return "".join(map(self._written.__getitem__, codes.tolist()))[:-1]


def align_texts(texts: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and align each text of ``texts``, keeping the columns that name it.

    Returns the measures of each text and its distinct linked pairs of tokens. A text
    that either tokenizer does not reproduce byte for byte has no tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for whole in batches:
            aligner = aligner or Aligner(folder)
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                counts = [[] for _ in range(4)]
                digests, pairs, links = [], [], []
                for *measured, digest, text_pairs, text_links in aligner.align(batch.column("text").to_pylist()):
                    for column, value in zip(counts, measured, strict=True):
                        column.append(value)
                    digests.append(digest)
                    pairs.append(text_pairs)
                    links.append(text_links)
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("doc_id", "text_hash", "digest", "n_docs")),
                     *(pa.array(column, pa.int64()) for column in counts), pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs).astype(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links).astype(np.int32)))],
                    [field.split()[0] for field in ALIGNED_SCHEMA.split(", ")])

    return texts.select("text", "doc_id", "text_hash", "digest", "n_docs").mapInArrow(align, ALIGNED_SCHEMA)


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Join ``rows`` to the entry of ``table`` with the same ``key``; rows without one go.

    ``table`` has one row per key, and ``weight`` says how many rows share it. Entries
    that more than one in ``FREQUENT`` rows share are broadcast, so there are at most
    that many; every other key is rare enough for a shuffle.
    """
    total = table.agg(F.sum(weight)).scalar()
    frequent = F.col(weight) * FREQUENT > total
    held = F.broadcast(table.where(frequent))
    rest = rows.join(F.broadcast(table.where(frequent).select(key)), key, "left_anti")
    return rows.join(held, key).union(rest.join(table.where(~frequent), key))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, n_texts, n_linked, best) of every pair of token ids linked in some text.

    ``n_linked`` counts the documents that hold the pair linked; ``best`` tells whether
    no other pair of the same A id is in more of them.
    """
    counts = materialize(aligned.select(F.explode("pairs").alias("pair"), "n_docs").groupBy("pair")
                         .agg(F.count(F.lit(1)).alias("n_texts"), F.sum("n_docs").alias("n_linked"))
                         .withColumn("a_id", F.shiftright("pair", 32)))
    highest = counts.groupBy("a_id").agg(F.max("n_linked").alias("highest"))
    return (counts.join(F.broadcast(highest), "a_id")  # no more rows than the vocabulary has tokens
            .select("pair", "n_texts", "n_linked", (F.col("n_linked") == F.col("highest")).alias("best")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, but with ``n_best`` and ``count_sum`` of all links."""
    link = F.explode(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))).alias("link")
    links = aligned.select("doc_id", "text_hash", link).select("doc_id", "text_hash", "link.pair", "link.n")
    weighed = join_by_frequency(links, materialize(count_pairs(aligned)), "pair", "n_texts").groupBy(
        "doc_id", "text_hash").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("n") * F.col("n_linked")).alias("count_sum"))
    return aligned.drop("pairs", "links").join(weighed, ["doc_id", "text_hash"], "left")


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of each document (doc_id, text) line up, one row per row.

    Returns its number of tokens by either tokenizer, of groups between the places where
    tokens of both end, and of links between tokens that share a byte; how many links
    belong to the pair that is linked in the most documents of all pairs with their A
    token; the sum over all links of the documents that hold their pair; and a digest of
    the groups. Null and empty texts, and texts that a tokenizer does not reproduce, have
    zeros and an empty digest. Rows with equal ``doc_id`` are documents of their own;
    other columns are ignored. ``tokenizer_dir`` holds the vocabularies and defaults to
    ``TOKENIZER_DIR``.
    """
    documents = documents.select("doc_id", "text")
    held = documents.where("text <> ''")
    texts = (held.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_docs"))
             .withColumn("text_hash", F.xxhash64("text")).withColumn("digest", F.when(F.col("n_docs") > 1, _digest())))
    measured = materialize(weigh_links(materialize(align_texts(texts, tokenizer_dir))).fillna(0))
    columns = [F.col(name) for name in MEASURES]
    single = measured.where("n_docs = 1").select("doc_id", *columns)
    copies = join_by_frequency(held.select("doc_id", _digest().alias("digest")),
                               measured.where("n_docs > 1").select("digest", "n_docs", *columns), "digest", "n_docs")
    without = documents.where("text is null or text = ''").select(
        "doc_id", *[F.lit("" if name == "groups_sha256" else 0).alias(name) for name in MEASURES])
    return single.union(copies.select("doc_id", *columns)).union(without)


def _digest() -> Column:
    return F.sha2("text", 256)


def aligned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers split each document of the corpus."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
