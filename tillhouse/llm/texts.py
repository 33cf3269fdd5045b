"""What the operators share about texts: their words, and running numpy over chunks of them."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]"

# How much text a task holds as arrays at once, apart from a single text that is longer.
CHUNK_BYTES = 1 << 18

# The columns by which `with_content_key` tells documents apart.
CONTENT_KEY = ("id_hash", "text_hash")


def text_or_empty(text: Column | str = "text") -> Column:
    """A text with null as empty."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """`whole_text` as Python can read it: bytes that aren't UTF-8 become U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def with_content_key(docs: DataFrame) -> DataFrame:
    """Each document as the struct ``row``, beside a key that only equal ids and texts share.

    The key is never null, and no column of the documents can clash with a working column.
    """
    hashes = (F.xxhash64("doc_id"), F.xxhash64(text_or_empty()))
    return docs.select(
        F.struct("*").alias("row"), *map(Column.alias, hashes, CONTENT_KEY)
    )


def replace_text(rows: DataFrame, text: Column) -> DataFrame:
    """The documents in the struct ``row`` with another text. If it differs, ``n_chars`` follows."""
    row, new = F.col("row"), F.col("new")
    columns = rows.schema["row"].dataType
    changed = row.withField("text", new)
    if "n_chars" in columns.names:
        length = F.length(new).cast(columns["n_chars"].dataType)
        length = F.when(new != row["text"], length).otherwise(row["n_chars"])
        changed = changed.withField("n_chars", length)
    return (
        rows.select(row, text.alias("new")).select(changed.alias("row")).select("row.*")
    )


def make_chunked_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that gives `compute` its arguments as lists, `CHUNK_BYTES` at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, batches):
            texts = [
                column for column in columns if not pa.types.is_integer(column.type)
            ]
            sizes = sum(pc.binary_length(column).to_numpy() for column in texts)
            for start, stop in iter_chunk_bounds(sizes, CHUNK_BYTES):
                yield compute(*(column[start:stop].to_pylist() for column in columns))

    run.__name__ = compute.__name__
    function = F.arrow_udf(run, returns)
    return lambda *columns: function(
        F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def iter_chunk_bounds(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs that exceed `budget` by at most their last item."""
    return iter_run_bounds((np.cumsum(sizes) - sizes) // budget)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and stop of each run of equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several items starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in one array, and the texts' `offsets` in it."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points.astype(np.int64), lengths_to_offsets([len(text) for text in texts])


def map_characters(points: np.ndarray, value_of: Callable[[str], int]) -> np.ndarray:
    """Apply a function to code points, calling it once for each different one."""
    table = np.bincount(points)
    found = np.flatnonzero(table)
    table[found] = [value_of(chr(point)) for point in found.tolist()]
    return table[points]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def struct_array(**fields: object) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Values cut into lists at their `offsets`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
