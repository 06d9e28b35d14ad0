"""Rewrite documents so that a model learns to fill in a missing middle.

A document is cut at two places between its words into prefix, middle and
suffix, which are put in an order that ends with the middle:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

All draws come from a hash of the document's id, so they never change between
runs.  The other documents stay as they are (``plain``), as do empty texts and
those in which a marker already occurs.  A missing text counts as empty.

Cutting works on whole Arrow arrays: texts are split into lists of units, the
lists flattened, every unit numbered within its text and sorted into its role,
and each role's units joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A word with the white space before it, or white space that ends a text.
UNIT = rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
BETWEEN = b"\xff"  # never part of UTF-8
SLICE_BYTES = 4 << 20


def parts_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of slices of about ``SLICE_BYTES``."""
    at, size = 0, 0
    for k, length in enumerate(pc.binary_length(texts).to_pylist()):
        if k > at and size + length > SLICE_BYTES:
            yield at, k - at
            at, size = k, 0
        size += length
    if at < len(texts):
        yield at, len(texts) - at


def cut(texts: pa.Array, h1: pa.Array, h2: pa.Array) -> pa.StructArray:
    """The number of units of each text, and its three pieces.

    The prefix ends after the smaller, the middle after the larger, of the
    remainders of ``h1`` and ``h2`` by the number of units plus one.
    """
    units = pc.split_pattern(pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\0" + BETWEEN), BETWEEN)
    sizes = pc.list_value_length(units).cast(pa.int64())  # one more than there are units: an empty one ends each list
    ends = [pc.subtract(h, pc.multiply(pc.divide(h, sizes), sizes)) for h in (h1, h2)]
    first, second = pc.min_element_wise(*ends), pc.max_element_wise(*ends)
    flat, text = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.subtract(pc.cumulative_sum(sizes), sizes)
    ordinal = pc.subtract(pa.array(range(len(flat)), pa.int64()), starts.take(text))
    in_prefix, before_suffix = pc.less(ordinal, first.take(text)), pc.less(ordinal, second.take(text))

    def joined(role: pa.Array, count: pa.Array) -> pa.Array:
        bounds = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(count).cast(pa.int32())])
        return pc.binary_join(pa.ListArray.from_arrays(bounds, flat.filter(role)), b"").cast(pa.string())

    return pa.StructArray.from_arrays([
        pc.subtract(sizes, 1), joined(in_prefix, first), joined(pc.and_not(before_suffix, in_prefix), pc.subtract(second, first)),
        joined(pc.invert(before_suffix), pc.subtract(sizes, second))], ["n", "prefix", "middle", "suffix"])


def cut_text(text: Column, h1: Column, h2: Column) -> Column:
    """A struct of ``n`` and the pieces of a text that isn't null."""

    @F.arrow_udf("struct<n:long, prefix:string, middle:string, suffix:string>")
    def pieces(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            done = [cut(texts.slice(at, n), *(h.slice(at, n) for h in draws)) for at, n in parts_of(texts)]
            yield pa.concat_arrays(done or [cut(texts, *draws)])

    return pieces(text, h1, h2)


def infilled(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` (doc_id, text), rewritten.

    ``percent`` in a hundred documents are cut, of these ``spm_percent`` in a
    hundred into the spm form.  Returns doc_id, n (units), form, prefix_chars
    and middle_chars (null if plain), and the new text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = {f"h{k}": F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long") for k in range(1, 5)}
    text, c = F.col("text"), F.col("cut")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    pieces = {"psm": F.concat(F.lit(PREFIX), c.prefix, F.lit(SUFFIX), c.suffix, F.lit(MIDDLE), c.middle),
              "spm": F.concat(F.lit(SUFFIX), c.suffix, F.lit(PREFIX), c.prefix, F.lit(MIDDLE), c.middle)}
    cut_up = F.col("form") != "plain"
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(draws)
            .select("doc_id", "text", form.alias("form"), cut_text(text, F.col("h1"), F.col("h2")).alias("cut"))
            .select("doc_id", c.n.alias("n"), "form",
                    F.when(cut_up, F.length(c.prefix)).cast("long").alias("prefix_chars"),
                    F.when(cut_up, F.length(c.middle)).cast("long").alias("middle_chars"),
                    F.when(F.col("form") == "psm", pieces["psm"]).when(F.col("form") == "spm", pieces["spm"]).otherwise(text).alias("text")))


def original(text: Column, form: Column) -> Column:
    """The text that a rewritten one was made from."""
    def put_back(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(text, f"(?s)^{first}(.*){second}(.*){MIDDLE}(.*)$", order)

    return (F.when(form == "psm", put_back(PREFIX, SUFFIX, "$1$3$2"))
            .when(form == "spm", put_back(SUFFIX, PREFIX, "$2$3$1")).otherwise(text))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with digests of the new text and of the text put back from it."""
    return infilled(read(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
