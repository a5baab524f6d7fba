"""Packing documents into fixed-width training sequences.

Each task tokenises the documents of its input split in order and cuts the
token stream into windows of at most ``width`` tokens. Cuts fall at document
ends, sentence ends or, in text without either, at regular steps. Dynamic
programming picks the cuts with the least padding plus cut penalties: the best
way to end a window at a cut extends the cheapest earlier cut within reach,
which a monotone queue keeps at hand, so the cost is linear in the cuts.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

WIDTH = 2048
END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 1.0
HARD_PENALTY = 24.0
# Text without a sentence end is cut at multiples of this many tokens; of
# sentence ends that close together, only the last one of a step is tried.
STEP = 32
# Tokens packed at once; what is left after the last cut goes to the next block.
BLOCK_TOKENS = 1 << 19
SEQUENCES_PER_TASK_BITS = 36

END_MARK = "<|endoftext|>"
# How byte_bpe_50k splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def load_encoding(folder: str):
    """The byte-level vocabulary in ``folder`` as an encoder, with its end mark at id 50256."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_MARK: len(ranks)})


def sentence_ends(encoding) -> np.ndarray:
    """For each token id, whether a sentence or line ends with it."""
    ends = np.zeros(encoding.n_vocab, bool)
    for token in range(encoding.n_vocab):
        text = encoding.decode_single_token_bytes(token)
        ends[token] = text.rstrip(b" \"')")[-1:] in (b".", b"!", b"?", b"\n")
    return ends


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, width: int) -> list[int]:
    """The cheapest chain of cuts from the first one into the last ``width`` tokens.

    ``cuts`` ascend from 0 with gaps of at most ``width``. A window costs its
    padding to ``width`` and the penalty of the cut that ends it.
    """
    at, cost = cuts.tolist(), penalties.tolist()
    before = [0] * len(at)
    total = [0.0] * len(at)
    queue = deque([(0.0, 0, 0)])  # cost plus place, place, index; both rise from left to right
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - width:
            queue.popleft()
        value, _, before[j] = queue[0]
        total[j] = value + width - here + cost[j]
        value = total[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    first = int(np.searchsorted(cuts, at[-1] - width, "right"))
    j = min(range(first, len(at)), key=lambda i: (total[i], -i))
    chain = []
    while j:
        chain.append(at[j])
        j = before[j]
    return [0, *reversed(chain)]


def candidate_cuts(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray,
                   step: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, and the penalty of each."""
    penalties = np.full(len(ids) + 1, np.inf)
    penalties[step::step] = HARD_PENALTY
    sentences = np.flatnonzero(ends[ids]) + 1
    cells = sentences // step
    sentences = sentences[np.append(cells[1:] != cells[:-1], True)] if len(sentences) else sentences
    penalties[sentences // step * step] = np.inf
    penalties[sentences] = SENTENCE_PENALTY
    penalties[document_ends] = 0.0
    penalties[0] = 0.0
    cuts = np.flatnonzero(penalties < np.inf)
    return cuts, penalties[cuts]


class _Packer:
    """Cuts one task's token stream into sequences, block by block."""

    def __init__(self, encoding, width: int, first_sequence: int):
        self.encoding, self.width, self.sequence = encoding, width, first_sequence
        self.ends = sentence_ends(encoding)
        self.ids: list[np.ndarray] = []
        self.documents: list[tuple[int, int, int]] = []  # id, tokens, tokens already packed
        self.waiting = 0

    def add(self, doc_id: int, text: str | None) -> None:
        ids = self.encoding.encode_to_numpy(text or "", allowed_special={END_MARK}, disallowed_special=())
        ids = np.append(ids.astype("<u4"), np.array([END_OF_DOCUMENT], "<u4"))
        self.ids.append(ids)
        self.documents.append((doc_id, len(ids), 0))
        self.waiting += len(ids)

    def pack(self, last: bool = False) -> list[tuple]:
        """Pieces of all complete windows; with ``last``, of what is left as well.

        The rest of a task's stream is below one window. It is split into
        sequences whose lengths are powers of two, which need no padding.
        """
        if not self.waiting:
            return []
        ids = np.concatenate(self.ids)
        lengths = np.array([n - done for _, n, done in self.documents])
        document_ends = np.cumsum(lengths)
        chain = [0]
        if len(ids) > self.width:
            cuts, penalties = candidate_cuts(ids, document_ends, self.ends, min(STEP, self.width // 2))
            chain = choose_cuts(cuts, penalties, self.width)
        if last:
            while rest := len(ids) - chain[-1]:
                chain.append(chain[-1] + min(self.width, 1 << (rest.bit_length() - 1)))
        pieces = self._pieces(ids, np.array(chain), document_ends)
        self._keep_from(ids, chain[-1], document_ends)
        return pieces

    def _pieces(self, ids: np.ndarray, chain: np.ndarray, document_ends: np.ndarray) -> list[tuple]:
        edges = np.sort(np.concatenate([chain, np.setdiff1d(document_ends[document_ends < chain[-1]], chain)]))
        windows = np.searchsorted(chain, edges[:-1], "right") - 1
        owners = np.searchsorted(document_ends, edges[:-1], "right")
        out = []
        for start, end, window, owner in zip(edges[:-1].tolist(), edges[1:].tolist(),
                                             windows.tolist(), owners.tolist(), strict=True):
            doc_id, tokens, done = self.documents[owner]
            began = int(document_ends[owner]) - (tokens - done)
            out.append((doc_id, start - began + done, end - start, zlib.crc32(ids[start:end].tobytes()),
                        tokens, self.sequence + window, start - int(chain[window])))
        self.sequence += len(chain) - 1
        return out

    def _keep_from(self, ids: np.ndarray, start: int, document_ends: np.ndarray) -> None:
        first = int(np.searchsorted(document_ends, start, "right"))
        kept = self.documents[first:]
        if kept:
            doc_id, tokens, _ = kept[0]
            kept[0] = (doc_id, tokens, tokens - (int(document_ends[first]) - start))
        self.documents, self.ids, self.waiting = kept, [ids[start:]], len(ids) - start


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, width: int = WIDTH) -> DataFrame:
    """Pack every document into sequences of at most ``width`` tokens.

    A document is its token ids and then id 1; a null or empty text is the id 1
    alone. Returns one row per piece: the document, where the piece starts in
    it, its length, a CRC-32 of its ids, the document's token count, and the
    sequence with the offset there. Order is kept within an input split, which
    one task reads, so nothing is shuffled and a lost task is packed again in
    the same way. Rows with equal ``doc_id`` are packed as documents of their own;
    other columns are ignored. ``tokenizer_dir`` holds the vocabulary and
    defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << SEQUENCES_PER_TASK_BITS
        packer = None
        for batch in batches:
            packer = packer or _Packer(load_encoding(folder), width, first)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, text.as_py())
                if packer.waiting >= BLOCK_TOKENS:
                    yield _batch(packer.pack())
        if packer:
            yield _batch(packer.pack(last=True))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
