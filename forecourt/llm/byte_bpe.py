"""Byte-level BPE encoding and decoding as Spark expressions, producing the same token ids as tiktoken.

`forecourt.llm.word_blocks` deduplicates the words in a block of texts and lists each word's candidate merges in rank
order. Higher-order functions apply the merges to the word's bytes, look up the resulting tokens in a literal rank map,
and reassemble the token ids of each text. No shuffle is needed. Decoding concatenates the bytes of the tokens.
"""

import base64
from dataclasses import dataclass
from pathlib import Path
from typing import Self
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, collection_literal
from forecourt.llm.expressions import let
from forecourt.llm.word_blocks import MAX_SINGLE_PASS_WORD_LENGTH, BlockSplitter
from forecourt.llm.workers import map_slices

BLOCK_BYTES = 1 << 23

_RANK_BUCKETS = 1 << 15


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer. A token's rank is its id, and lower-ranked merges are applied first."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a piece for every single byte"
            )

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every row, including duplicates and rows with a null id.

        A null or empty ``text`` yields no tokens. Special tokens are encoded as plain text. Other columns are ignored.
        """
        id_type = docs.select("doc_id").schema[0].dataType.simpleString()
        schema = f"""words array<struct<bytes: binary, merges: array<long>>>,
            texts array<struct<doc_id: {id_type}, words: array<int>>>"""
        blocks_df = map_slices(
            docs.select("doc_id", "text"),
            BlockSplitter(self.ranks).split,
            schema,
            limit=BLOCK_BYTES,
        )

        def build_row(ids_by_word: Column, text: Column) -> Column:
            token_ids = F.flatten(
                F.transform(text["words"], lambda word_index: ids_by_word[word_index])
            )
            return F.struct(
                text["doc_id"].alias("doc_id"), token_ids.alias("token_ids")
            )

        rank_map = self._rank_map()
        encoded_words = F.transform(
            "words", lambda word: _encode_word_expr(rank_map, word)
        )
        return blocks_df.select(
            F.inline(
                let(
                    encoded_words,
                    lambda ids: F.transform("texts", lambda text: build_row(ids, text)),
                )
            )
        )

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Null and unknown ids are skipped; a null array returns null."""
        tokens_by_rank = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        vocab = collection_literal(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            "array<binary>",
        )
        # array_join only accepts strings. Casts between binary and string are lossless, even for partial characters.
        tokens = vocab.cast("array<string>")
        return F.array_join(
            F.transform(token_ids, lambda token_id: F.get(tokens, token_id)), ""
        ).cast("binary")

    def _rank_map(self) -> Column:
        """Build a literal lookup table of ranks, keyed by the token's bytes decoded as Latin-1.

        Map lookups in Spark are linear scans, so the ranks are hash-bucketed by key into an array of small maps.
        """
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            key = token.decode("latin-1")
            buckets[crc32(key.encode()) % _RANK_BUCKETS][key] = rank
        return collection_literal(buckets, "array<map<string,int>>")


def _encode_word_expr(rank_map: Column, word: Column) -> Column:
    """Return a word's token ids: its own rank if it is in the vocabulary, otherwise the ranks of its merged tokens."""
    offsets_by_length = collection_literal(
        [list(range(length + 1)) for length in range(MAX_SINGLE_PASS_WORD_LENGTH + 1)],
        "array<array<int>>",
    )

    def lookup_rank(token: Column) -> Column:
        return rank_map[F.crc32(token).bitwiseAND(_RANK_BUCKETS - 1)][token]

    def mask_to_offsets(cuts: Column) -> Column:
        return F.filter(
            offsets_by_length[F.length(word["bytes"])],
            lambda offset: F.getbit(cuts, offset) == 1,
        )

    def lookup_token_ids(text: Column, offsets: Column) -> Column:
        def lookup_token_id(end: Column, index: Column) -> Column:
            return let(
                F.substring(text, offsets[index] + 1, end - offsets[index]), lookup_rank
            )

        return F.transform(F.filter(offsets, lambda end: end > 0), lookup_token_id)

    def encode(text: Column) -> Column:
        token_offsets = F.aggregate(
            word["merges"], F.lit(-1).cast("long"), _merge, mask_to_offsets
        )
        merged_ids = let(token_offsets, lambda offsets: lookup_token_ids(text, offsets))
        return let(
            lookup_rank(text),
            lambda word_rank: F.when(word_rank.isNull(), merged_ids).otherwise(
                F.array(word_rank)
            ),
        )

    return let(F.decode(word["bytes"], "ISO-8859-1"), encode)


def _merge(cuts: Column, span: Column) -> Column:
    """Merge `span` if it covers exactly two tokens. `cuts` is a bitmask of the remaining token boundaries."""
    interior_mask = F.shiftleft(span, 1).bitwiseAND(F.shiftright(span, 1))
    is_token_pair = (F.bit_count(cuts.bitwiseAND(span)) == 3) & (
        F.bit_count(cuts.bitwiseAND(interior_mask)) == 1
    )
    return F.when(
        is_token_pair, cuts.bitwiseAND(F.bitwise_not(interior_mask))
    ).otherwise(cuts)
