"""Cost-balanced packing of tokenised documents into training sequences.

A training step waits for its slowest sequence, and attention makes one long
document dearer than many short ones.  The cost of a document is estimated as
a linear plus a quadratic term of its length; documents are taken in
descending order, and each goes to the cheapest sequence that still has room.
A document that fits nowhere is cut over the sequences with the most room, so
a block of documents leaves less than one sequence of padding.

Each task packs the documents of its own partition in blocks, so nothing is
shuffled and memory is bounded by a block and its longest document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.llm.words import as_bytes, batch_of

BLOCK_TOKENS = 8_000_000
# Rows of an output batch are cut so that it holds about this many tokens.
BATCH_TOKENS = 2_000_000

# Distinct stretches whose ids a worker remembers, about 250 MB at most.
REMEMBERED = 1_200_000
# Marks after a word, which the tokenizer takes apart from letters.
CLOSING = b".,;:!?"

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The tokenizer never joins text across white space, so each distinct
    stretch between blanks is encoded once and its ids are reused.  It ignores
    case and parts letters from marks, so a word encoded once also serves at the
    beginning and the end of a sentence.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.uint32(end_id).astype("<u4").tobytes()
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + 2 * len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        parts = []
        for word in new:
            core = word.rstrip(CLOSING)
            parts.append((core.lower(), word[len(core) :]) if core[-1:].isalpha() else (word, b""))
        unknown = [p for p in set().union(*parts) if p not in self.known]
        # Plain letters are one piece already, which the model takes as it is.
        plain = [p for p in unknown if p.isalpha()]
        tokenize = self.tokenizer.model.tokenize
        self.known.update((p, np.array([t.id for t in tokenize(p.decode())], "<u4").tobytes()) for p in plain)
        self._encode([p for p in unknown if not p.isalpha()])
        self.known.update((word, self.known[core] + self.known[marks]) for word, (core, marks) in zip(new, parts))

    def _encode(self, new: list[bytes]) -> None:
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            found = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            owner = np.fromiter((-1 if w is None else w for w in found.word_ids), np.int64, len(found))
            ends = 4 * np.searchsorted(owner, np.arange(len(part) + 1))
            self.known.update((w, ids[ends[k] : ends[k + 1]]) for k, w in enumerate(part))

    def of(self, texts: list[bytes | None]) -> list[bytes]:
        split = [(text or b"").split() for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]


@lru_cache(maxsize=1)
def token_ids(definition: str, end_id: int) -> TokenIds:
    """The ids a worker knows; they serve all tasks that it runs."""
    return TokenIds(definition, end_id)


def assign(lengths: np.ndarray, capacity: int, hidden_size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for one block.

    Stretches of ``capacity`` tokens fill sequences of their own; what is
    left of each document is balanced by cost over as few sequences as hold it.
    """
    pieces, sequence = [], 0
    whole = lengths // capacity
    for doc in np.flatnonzero(whole):
        for k in range(whole[doc]):
            pieces.append((int(doc), k * capacity, capacity, sequence, 0))
            sequence += 1
    rest = lengths - whole * capacity
    bins = -(-int(rest.sum()) // capacity)
    room = np.full(bins, capacity, np.int64)
    cost = np.zeros(bins)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(whole[doc] * capacity), int(rest[doc])
        while left:
            best = int(np.where(room >= left, cost, np.inf).argmin())
            if room[best] < left:
                best = int(room.argmax())
            size = min(left, int(room[best]))
            pieces.append((int(doc), start, size, sequence + best, capacity - int(room[best])))
            room[best] -= size
            cost[best] += size + size * size / (6 * hidden_size)
            start, left = start + size, left - size
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    hidden_size: int = 4096,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Cut and place every document; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    piece has its document's id, the number of ids before it, its length and
    ids (little-endian unsigned 32-bit), the document's length with the end
    id, its sequence and its offset there.  A null or blank text is the end id
    alone; a null ``doc_id`` stays null; repeated rows are packed each for
    itself; an empty table gives no rows.  ``hidden_size`` is the model width
    that weighs attention against the rest of a layer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches):
        schema = pa.schema(
            [(n, pa.binary() if n == "ids" else pa.int64()) for n in (p.split()[0] for p in PIECE.split(", "))]
        )
        tokens = token_ids(definition, end_id)
        first = TaskContext.get().partitionId() << 36
        keys, ids, held = [], [], 0

        def flush():
            nonlocal first
            lengths = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            pieces = assign(lengths, capacity, hidden_size)
            step = max(1, BATCH_TOKENS * len(pieces) // max(1, int(lengths.sum())))
            for i in range(0, len(pieces), step):
                part = pieces[i : i + step]
                doc, start, length, sequence, offset = zip(*part)
                cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)]
                yield batch_of(
                    schema,
                    (
                        [keys[d] for d in doc],
                        start,
                        length,
                        cut,
                        lengths[list(doc)],
                        [first + s for s in sequence],
                        offset,
                    ),
                )
            first += 1 + max((p[3] for p in pieces), default=-1)

        for batch in batches:
            texts = as_bytes(batch.column(1))
            names = batch.column(0).to_pylist()
            for i in range(0, len(texts), 1000):
                found = tokens.of(texts[i : i + 1000])
                keys += names[i : i + 1000]
                ids += found
                held += sum(map(len, found)) // 4
                if held >= block_tokens:
                    yield from flush()
                    keys, ids, held = [], [], 0
        if ids:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECE)
