"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Documents are hashed into groups of
bounded size, and each group is packed independently, tracking free capacity in a tournament tree.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from riskweir.functions.draws import SEED
from riskweir.llm.batches import map_text_blocks
from riskweir.llm.columns import ColumnBuilder, text_or_empty
from riskweir.llm.tokenization import Encoder
from riskweir.sources.storage import materialize_with_metrics

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 4096

# Larger text blocks reduce the fraction of words that the tokenizer has not yet seen.
_ENCODED_BYTES = 2**24
# Very long documents are spread across groups in blocks of this many pieces.
_PIECES_PER_BLOCK = 64


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents with ``split_into_pieces``, then pack them with ``pack_pieces``."""
    return pack_pieces(
        split_into_pieces(documents, tokenizer_file, end_id, length), length
    )


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into pieces of at most ``length`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as
    little-endian uint32); other columns are dropped. Null or empty text yields only ``end_id``.
    Every row produces its own pieces, including duplicate rows and rows with a null id.
    """
    return_type = (
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    )
    split_fn = partial(_tokenize_and_split, Encoder(tokenizer_file), end_id, length)
    pieces = map_text_blocks(
        split_fn,
        return_type,
        make_valid_utf8(text_or_empty()),
        block_bytes=_ENCODED_BYTES,
    )
    return documents.select("doc_id", inline(pieces))


def pack_pieces(
    pieces: DataFrame,
    length: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = SEED,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Sequence ids are unique but not consecutive. Ties in piece length are broken by ``doc_id`` and
    ``start``. The result is independent of input partitioning and order, unless one id is frequent
    enough to skew a group; in that case, pieces are hashed by row position instead.
    """
    builder = ColumnBuilder(pieces.drop("sequence_id", "offset"))
    columns = builder.rows.columns
    row_id_col = builder.add(monotonically_increasing_id())
    builder.rows, metrics = materialize_with_metrics(builder.rows, pieces=count("*"))
    hash_key = struct("doc_id", floor(col("start") / (length * _PIECES_PER_BLOCK)))
    if _has_frequent_id(builder.rows, group_pieces // _PIECES_PER_BLOCK + 1):
        hash_key = col(row_id_col)
    n_groups = 1 + metrics["pieces"] // group_pieces
    group_col = builder.add(pmod(xxhash64(lit(seed), hash_key), n_groups))

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        table, base_id = (
            table.select(columns).sort_by(sort_keys),
            table[group_col][0].as_py() << 24,
        )
        bins, offsets = np.array(list(first_fit(table["length"].to_pylist(), length))).T
        table = table.append_column("sequence_id", pa.array(base_id + bins))
        return table.append_column("offset", pa.array(offsets))

    null_long = lit(None).cast("long")
    output_schema = builder.finish(sequence_id=null_long, offset=null_long).schema
    return builder.rows.groupBy(group_col).applyInArrow(pack_group, output_schema)


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    The output columns are ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``.
    Token ids are padded to ``length``, unless the token count is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            n_tokens,
            concat(ids, padding).alias("ids"),
        )
    )


def first_fit(sizes: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the first bin it fits in, yielding the bin index and offset.

    Each leaf of the tournament tree holds a bin's remaining capacity, and each internal node holds
    the maximum of its children, so both search and update take logarithmic time.
    """
    n_leaves = 2 ** len(sizes).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    for size in sizes:
        if size > capacity:
            raise ValueError(
                f"a piece of {size} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < size)
        yield node - n_leaves, capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def _tokenize_and_split(
    encoder: Encoder, end_id: int, length: int, texts: list[bytes]
) -> Iterator[list[tuple]]:
    for encoded in encoder(texts):
        ids = np.append(encoded, end_id).astype("<u4")
        pieces = {
            start: ids[start : start + length] for start in range(0, len(ids), length)
        }
        yield [
            (start, len(piece), len(ids), piece.tobytes())
            for start, piece in pieces.items()
        ]


def _has_frequent_id(pieces: DataFrame, threshold: int) -> bool:
    rows_per_id = pieces.filter("start = 0").groupBy("doc_id").count()
    return not rows_per_id.filter(col("count") > threshold).isEmpty()
