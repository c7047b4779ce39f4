"""Counting tokens of a byte-pair vocabulary without producing them.

Byte-pair encoding joins the adjacent pair of symbols that ranks first until no
pair is in the vocabulary.  Each join makes one symbol of two, so a text has as
many tokens as it had symbols at first, less the joins.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from sys import getsizeof

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources import tables

SPACE = "▁"
#: Bytes of memory that a task's remembered words may take, about, and the longest word remembered.
_REMEMBERED, _LONGEST = 150_000_000, 40


def load_ranks(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece BPE model and their ranks; the lowest is joined first.

    The model must leave text as it is apart from marking spaces, put a space
    before it, and spell characters that it lacks in bytes.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    own = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in own}
    probe = " Aﬁ  b "
    if not any(map(model.is_byte, ids)) or "".join(model.encode(probe, out_type=str)) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{model_file}: only models that keep the text as it is and spell unknown characters in bytes are counted")
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in ranks):
        raise ValueError(f"{model_file}: pieces that go on after a space or line break are not counted")
    return ranks


def count_tokens(symbols: str, ranks: dict[str, float]) -> int:
    """Tokens of one stretch of text whose spaces are marked already.

    Adjacent pairs wait in a heap by rank, then place.  The symbols form a
    linked list, so a join touches only its neighbours.
    """
    n = len(symbols)
    count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
    parts: list[str] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := symbols[i : i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, left, joined = heappop(heap)
        right = after[left]
        if right >= n or not parts[left] or parts[left] + parts[right] != joined:
            continue  # one of the two was joined with another meanwhile
        parts[left], parts[right] = joined, ""
        count -= 1
        after[left] = follower = after[right]
        if follower < n:
            before[follower] = left
            pair = joined + parts[follower]
            if pair in ranks:
                heappush(heap, (ranks[pair], left, pair))
        leader = before[left]
        if leader >= 0:
            pair = parts[leader] + joined
            if pair in ranks:
                heappush(heap, (ranks[pair], leader, pair))
    return count


class WordCounts(dict):
    """Token counts of words, each worked out when first asked for.

    No piece goes on after a space or line break, so a text's count is the sum
    over its words, each with the spaces or the line break before it.
    """

    _word = re.compile(r"\n[^ \n]*| +[^ \n]*")

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.size = 0

    def __missing__(self, word: str) -> int:
        count = count_tokens(word.replace(" ", SPACE), self.ranks)
        if len(word) <= _LONGEST:  # longer ones, such as lines of languages without spaces, hardly come back
            self.size += getsizeof(word) + 100
            if self.size > _REMEMBERED:
                self.clear()
                self.size = 0
            self[word] = count
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self._word.findall(" " + text.replace(SPACE, " "))))


_latest = WordCounts({})


def _known_words(ranks: dict[str, float]) -> WordCounts:
    """The word counts of this worker process, which later tasks go on with; only those of the latest model are kept."""
    global _latest
    if _latest.ranks is not ranks:
        _latest = WordCounts(ranks)
    return _latest


def _counter(ranks: Broadcast[dict[str, float]]):
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(map(_known_words(ranks.value).of, texts.to_pylist()), pa.int64())

    return count


def with_token_counts(docs: DataFrame, model_file: str, *, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text, as the model's own library encodes it.

    Nothing is added for the begin or end of a text, and strings that look like
    special tokens are plain text.  Null and empty texts have no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(model_file))
    return docs.withColumn(output, _counter(ranks)(F.col(text)))


def document_tokens(
    spark: SparkSession, root: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = with_token_counts(tables.read_table(spark, root, "documents").select("doc_id", "text"), model_file)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
